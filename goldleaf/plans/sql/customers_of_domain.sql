SELECT * FROM silver_customers WHERE domains = 'mailbox.example'
