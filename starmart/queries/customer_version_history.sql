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
batches AS (
    SELECT customer_name, customer_address, customer_birthday, customer_email,
           greatest(coalesce(order_created_date - DATE '2024-12-16' + 1, 0), 0) AS batch
    FROM feed WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
),
picked AS (
    SELECT customer_name, customer_address, customer_birthday, customer_email,
           TIMESTAMPTZ '2025-01-02 02:00:00+00' + to_days(CAST(batch AS INTEGER)) AS valid_from
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_name, customer_email, batch
                                       ORDER BY customer_address DESC NULLS LAST, customer_birthday DESC NULLS LAST) AS rn
          FROM batches WHERE batch <= 16)
    WHERE rn = 1
),
ids AS (
    SELECT customer_id, customer_name, customer_email FROM d_customer
    UNION ALL
    SELECT (SELECT coalesce(max(customer_id), 0) FROM d_customer) + row_number() OVER (ORDER BY customer_name, customer_email),
           customer_name, customer_email
    FROM (SELECT DISTINCT customer_name, customer_email FROM picked) p
    WHERE NOT EXISTS (SELECT 1 FROM d_customer c WHERE c.customer_name = p.customer_name AND c.customer_email = p.customer_email)
),
states AS (
    SELECT customer_id, customer_name, customer_address, customer_birthday, customer_email, load_dttm AS valid_from FROM d_customer
    UNION ALL
    SELECT i.customer_id, p.customer_name, p.customer_address, p.customer_birthday, p.customer_email, p.valid_from
    FROM picked p JOIN ids i ON i.customer_name = p.customer_name AND i.customer_email = p.customer_email
),
changes AS (
    SELECT *, row_number() OVER w AS nth, lag(customer_address) OVER w AS address_before, lag(customer_birthday) OVER w AS birthday_before
    FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, customer_name, customer_address, customer_birthday, customer_email, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
FROM changes
WHERE nth = 1 OR customer_address IS DISTINCT FROM address_before OR customer_birthday IS DISTINCT FROM birthday_before
