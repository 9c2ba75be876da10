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
)
SELECT 'craftsman' AS dimension, craftsman_name AS key_name, craftsman_email AS key_email,
       CAST(NULL AS VARCHAR) AS key_description, CAST(NULL AS DECIMAL(15,2)) AS key_price, count(*) AS versions
FROM (SELECT DISTINCT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email FROM feed)
WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
GROUP BY craftsman_name, craftsman_email HAVING count(*) >= 2
UNION ALL
SELECT 'customer', customer_name, customer_email, NULL, NULL, count(*)
FROM (SELECT DISTINCT customer_name, customer_address, customer_birthday, customer_email FROM feed)
WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
GROUP BY customer_name, customer_email HAVING count(*) >= 2
UNION ALL
SELECT 'product', product_name, NULL, product_description, product_price, count(*)
FROM (SELECT DISTINCT product_name, product_description, product_type, product_price FROM feed)
WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL
GROUP BY product_name, product_description, product_price HAVING count(*) >= 2
