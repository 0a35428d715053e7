-- Bronze, silver and dimension contents over the raw tables, as CTEs (DuckDB).
bronze_orders AS (
  SELECT order_id, customer_id, product_id, order_date,
         CASE WHEN regexp_full_match(trim(quantity), '-?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END AS quantity,
         total_amount, source_file, timezone('UTC', landed_at) AS landed_at, quantity AS quantity_text
  FROM raw_orders
),
bronze_orders_typed AS (
  SELECT order_id, customer_id, product_id, order_date, quantity, total_amount, source_file, landed_at,
         CASE WHEN quantity_text IS NOT NULL AND quantity IS NULL
              THEN CAST(to_json(struct_pack(quantity := quantity_text)) AS VARCHAR) END AS _rescued_data
  FROM bronze_orders
),
order_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY landed_at DESC, source_file DESC, total_amount ASC NULLS LAST, quantity ASC NULLS LAST,
               customer_id ASC NULLS LAST, product_id ASC NULLS LAST, order_date ASC NULLS LAST) AS rn
    FROM bronze_orders_typed) t
  WHERE rn = 1
),
silver_orders_parsed AS (
  SELECT order_id, customer_id, product_id,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_STRPTIME(order_date, '%Y-%m-%d') END AS order_date,
         quantity, total_amount
  FROM order_latest
),
silver_orders AS (
  SELECT order_id, customer_id, product_id, CAST(order_date AS TIMESTAMP) AS order_date, quantity, total_amount,
         CAST(year(order_date) AS INTEGER) AS year
  FROM silver_orders_parsed
),
silver_customers AS (
  SELECT customer_id, email, city, state,
         CASE WHEN strpos(email, '@') > 0 THEN split_part(email, '@', 2) END AS domains,
         first_name || ' ' || last_name AS full_name,
         timezone('UTC', landed_at) AS landed_at
  FROM raw_customers
),
customer_loads AS (
  SELECT *, CAST(landed_at AS DATE) AS load_day FROM silver_customers
),
customer_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY customer_id
             ORDER BY load_day DESC, email ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST,
                      domains ASC NULLS LAST, full_name ASC NULLS LAST) AS rn,
           min(load_day) OVER (PARTITION BY customer_id) AS first_day
    FROM customer_loads) t
  WHERE rn = 1
),
dim_customers AS (
  SELECT customer_id, email, city, state, domains, full_name,
         CAST(row_number() OVER (ORDER BY first_day, customer_id) AS BIGINT) AS DimCustomerKey,
         CAST(load_day AS TIMESTAMP) AS update_date,
         CAST(first_day AS TIMESTAMP) AS create_date
  FROM customer_latest
),
silver_products AS (
  SELECT product_id, product_name, category, brand, price, timezone('UTC', updated_at) AS updated_at,
         price * 0.90 AS discounted_price
  FROM raw_products
),
product_stage AS (
  SELECT * FROM silver_products WHERE product_id IS NOT NULL AND product_name IS NOT NULL
),
product_survivors AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_id, updated_at
      ORDER BY product_name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST, price ASC NULLS LAST,
               discounted_price ASC NULLS LAST) AS rn
    FROM product_stage) t
  WHERE rn = 1
),
product_marked AS (
  SELECT *,
         (lag(updated_at) OVER w IS NULL
          OR lag(product_name) OVER w IS DISTINCT FROM product_name
          OR lag(category) OVER w IS DISTINCT FROM category
          OR lag(brand) OVER w IS DISTINCT FROM brand
          OR lag(price) OVER w IS DISTINCT FROM price) AS is_version
  FROM product_survivors
  WINDOW w AS (PARTITION BY product_id ORDER BY updated_at)
),
product_versions AS (
  SELECT product_id, product_name, category, brand, price, discounted_price,
         updated_at AS EffectiveDate,
         lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS EndDate
  FROM product_marked
  WHERE is_version
),
current_products AS (
  SELECT * FROM product_versions WHERE EndDate IS NULL
)
