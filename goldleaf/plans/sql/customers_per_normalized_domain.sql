SELECT CASE WHEN split_part(lower(trim(email)), '@', 2) <> '' AND strpos(email, '@') > 0
            THEN split_part(lower(trim(email)), '@', 2) END AS domain,
       count(*) AS customers
FROM dim_customers GROUP BY 1
