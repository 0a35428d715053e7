SELECT CAST(timezone('UTC', landed_at) AS DATE) AS load_day,
       CASE WHEN email IS NULL THEN 'null'
            WHEN trim(email) = '' THEN 'empty'
            WHEN trim(email) <> email THEN 'padded'
            WHEN strpos(email, '@') = 0 THEN 'no_at'
            WHEN len(string_split(email, '@')) > 2 THEN 'many_at'
            WHEN split_part(email, '@', 1) = '' THEN 'empty_local'
            WHEN split_part(email, '@', 2) = '' THEN 'empty_domain'
            WHEN email <> lower(email) THEN 'upper_case'
            ELSE 'ok' END AS issue,
       count(*) AS rows
FROM raw_customers GROUP BY 1, 2
