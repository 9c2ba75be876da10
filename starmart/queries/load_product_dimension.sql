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
)
SELECT * FROM product_next
