WITH staged AS (
    SELECT row_id, email,
           CASE WHEN created_at IS NULL THEN TIMESTAMP '2026-09-24'
                WHEN regexp_full_match(created_at,
                         '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-](0\d|1[0-5])')
                     AND created_at NOT LIKE '0000%'
                THEN try_cast(created_at[:19] AS TIMESTAMP) - to_hours(created_at[20:]::INT)
           END AS instant,
           CASE WHEN instant IS NULL THEN '22007'
                WHEN email IS NULL OR first_name IS NULL OR last_name IS NULL THEN '23502'
                WHEN trim(first_name, ' ') = '' OR trim(last_name, ' ') = ''
                     OR NOT regexp_full_match(email, '[^@\s\v]+@[^@\s\v]+\.[^@\s\v]+') THEN '23514'
           END AS fault
    FROM import_rows
    WHERE entity = 'customer'
), checked AS (
    SELECT *, min(row_id) FILTER (fault IS NULL) OVER (PARTITION BY lower(email)) AS first_sound,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN first_sound < row_id OR lower(email) IN (SELECT lower(email) FROM customers)
                THEN '23505' END AS sqlstate
    FROM staged
)
SELECT row_id, sqlstate,
       (SELECT coalesce(max(customer_id), 0) FROM customers)
           + row_number() OVER (ORDER BY row_id) AS customer_id,
       email, instant AS created_at
FROM checked
WHERE sqlstate IS NULL
UNION ALL BY NAME
SELECT row_id, sqlstate FROM checked WHERE sqlstate IS NOT NULL
