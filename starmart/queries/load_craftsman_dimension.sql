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
)
SELECT * FROM craftsman_next
