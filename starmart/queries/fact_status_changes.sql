WITH feed AS (
    SELECT order_id, order_created_date, order_completion_date, order_status, craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, product_id, product_name, product_description, product_type, product_price, customer_id, customer_name, customer_address, customer_birthday, customer_email FROM src1_market_wide
    UNION
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status, c.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email, c.product_id, c.product_name, c.product_description, c.product_type, c.product_price, o.customer_id, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email
    FROM src2_orders_customers o
    JOIN src2_masters_products c ON o.product_id = c.product_id AND o.craftsman_id = c.craftsman_id
    UNION
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status, m.craftsman_id, m.craftsman_name, m.craftsman_address, m.craftsman_birthday, m.craftsman_email, o.product_id, o.product_name, o.product_description, o.product_type, o.product_price, c.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email
    FROM src3_orders o
    JOIN src3_craftsmen m ON o.craftsman_id = m.craftsman_id
    JOIN src3_customers c ON o.customer_id = c.customer_id
    UNION
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status, o.craftsman_id, o.craftsman_name, o.craftsman_address, o.craftsman_birthday, o.craftsman_email, o.product_id, o.product_name, o.product_description, o.product_type, o.product_price, c.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email
    FROM ext_products_orders o
    JOIN ext_customers c ON o.customer_id = c.customer_id
),
craftsman_src AS (
    SELECT DISTINCT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM feed
),
craftsman_best AS (
    SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM (
        SELECT *, row_number() OVER (PARTITION BY craftsman_name, craftsman_email ORDER BY craftsman_address DESC NULLS LAST, craftsman_birthday DESC NULLS LAST) AS rn
        FROM craftsman_src WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
    ) WHERE rn = 1
),
craftsman_ins AS (
    SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craftsman_best b
    WHERE NOT EXISTS (SELECT 1 FROM d_craftsman t WHERE t.craftsman_name = b.craftsman_name AND t.craftsman_email = b.craftsman_email)
    UNION ALL
    SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM craftsman_src WHERE craftsman_name IS NULL OR craftsman_email IS NULL
),
craftsman_next AS (
    SELECT t.craftsman_id, t.craftsman_name, CASE WHEN b.craftsman_name IS NOT NULL THEN b.craftsman_address ELSE t.craftsman_address END AS craftsman_address, CASE WHEN b.craftsman_name IS NOT NULL THEN b.craftsman_birthday ELSE t.craftsman_birthday END AS craftsman_birthday, t.craftsman_email, CASE WHEN b.craftsman_name IS NOT NULL THEN TIMESTAMPTZ '2025-01-02 02:00:00+00' ELSE t.load_dttm END AS load_dttm
    FROM d_craftsman t LEFT JOIN craftsman_best b ON t.craftsman_name = b.craftsman_name AND t.craftsman_email = b.craftsman_email
    UNION ALL
    SELECT (SELECT coalesce(max(craftsman_id), 0) FROM d_craftsman) + row_number() OVER (ORDER BY craftsman_name ASC NULLS FIRST, craftsman_address ASC NULLS FIRST, craftsman_birthday ASC NULLS FIRST, craftsman_email ASC NULLS FIRST) AS craftsman_id,
           craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, TIMESTAMPTZ '2025-01-02 02:00:00+00' AS load_dttm
    FROM craftsman_ins
),
product_src AS (
    SELECT DISTINCT product_name, product_description, product_type, product_price FROM feed
),
product_best AS (
    SELECT product_name, product_description, product_type, product_price FROM (
        SELECT *, row_number() OVER (PARTITION BY product_name, product_description, product_price ORDER BY product_type DESC NULLS LAST) AS rn
        FROM product_src WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL
    ) WHERE rn = 1
),
product_ins AS (
    SELECT product_name, product_description, product_type, product_price FROM product_best b
    WHERE NOT EXISTS (SELECT 1 FROM d_product t WHERE t.product_name = b.product_name AND t.product_description = b.product_description AND t.product_price = b.product_price)
    UNION ALL
    SELECT product_name, product_description, product_type, product_price FROM product_src WHERE product_name IS NULL OR product_description IS NULL OR product_price IS NULL
),
product_next AS (
    SELECT t.product_id, t.product_name, t.product_description, CASE WHEN b.product_name IS NOT NULL THEN b.product_type ELSE t.product_type END AS product_type, t.product_price, CASE WHEN b.product_name IS NOT NULL THEN TIMESTAMPTZ '2025-01-02 02:00:00+00' ELSE t.load_dttm END AS load_dttm
    FROM d_product t LEFT JOIN product_best b ON t.product_name = b.product_name AND t.product_description = b.product_description AND t.product_price = b.product_price
    UNION ALL
    SELECT (SELECT coalesce(max(product_id), 0) FROM d_product) + row_number() OVER (ORDER BY product_name ASC NULLS FIRST, product_description ASC NULLS FIRST, product_type ASC NULLS FIRST, product_price ASC NULLS FIRST) AS product_id,
           product_name, product_description, product_type, product_price, TIMESTAMPTZ '2025-01-02 02:00:00+00' AS load_dttm
    FROM product_ins
),
customer_src AS (
    SELECT DISTINCT customer_name, customer_address, customer_birthday, customer_email FROM feed
),
customer_best AS (
    SELECT customer_name, customer_address, customer_birthday, customer_email FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_name, customer_email ORDER BY customer_address DESC NULLS LAST, customer_birthday DESC NULLS LAST) AS rn
        FROM customer_src WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
    ) WHERE rn = 1
),
customer_ins AS (
    SELECT customer_name, customer_address, customer_birthday, customer_email FROM customer_best b
    WHERE NOT EXISTS (SELECT 1 FROM d_customer t WHERE t.customer_name = b.customer_name AND t.customer_email = b.customer_email)
    UNION ALL
    SELECT customer_name, customer_address, customer_birthday, customer_email FROM customer_src WHERE customer_name IS NULL OR customer_email IS NULL
),
customer_next AS (
    SELECT t.customer_id, t.customer_name, CASE WHEN b.customer_name IS NOT NULL THEN b.customer_address ELSE t.customer_address END AS customer_address, CASE WHEN b.customer_name IS NOT NULL THEN b.customer_birthday ELSE t.customer_birthday END AS customer_birthday, t.customer_email, CASE WHEN b.customer_name IS NOT NULL THEN TIMESTAMPTZ '2025-01-02 02:00:00+00' ELSE t.load_dttm END AS load_dttm
    FROM d_customer t LEFT JOIN customer_best b ON t.customer_name = b.customer_name AND t.customer_email = b.customer_email
    UNION ALL
    SELECT (SELECT coalesce(max(customer_id), 0) FROM d_customer) + row_number() OVER (ORDER BY customer_name ASC NULLS FIRST, customer_address ASC NULLS FIRST, customer_birthday ASC NULLS FIRST, customer_email ASC NULLS FIRST) AS customer_id,
           customer_name, customer_address, customer_birthday, customer_email, TIMESTAMPTZ '2025-01-02 02:00:00+00' AS load_dttm
    FROM customer_ins
),
staged AS (
    SELECT p.product_id, m.craftsman_id, c.customer_id, s.order_created_date, s.order_completion_date, s.order_status
    FROM feed s
    JOIN craftsman_next m ON m.craftsman_name = s.craftsman_name AND m.craftsman_email = s.craftsman_email
    JOIN customer_next c ON c.customer_name = s.customer_name AND c.customer_email = s.customer_email
    JOIN product_next p ON p.product_name = s.product_name AND p.product_description = s.product_description
                       AND p.product_price = s.product_price
),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, craftsman_id, customer_id, order_created_date
                                     ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
        FROM staged WHERE order_created_date IS NOT NULL
    ) WHERE rn = 1
)
SELECT f.order_id, f.order_status AS old_status, b.order_status AS new_status,
       f.order_completion_date AS old_completion_date, b.order_completion_date AS new_completion_date
FROM f_order f JOIN best b ON f.product_id = b.product_id AND f.craftsman_id = b.craftsman_id
     AND f.customer_id = b.customer_id AND f.order_created_date = b.order_created_date
WHERE f.order_status IS DISTINCT FROM b.order_status
   OR f.order_completion_date IS DISTINCT FROM b.order_completion_date
