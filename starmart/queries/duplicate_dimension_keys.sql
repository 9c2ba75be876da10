SELECT 'craftsman' AS dimension, craftsman_name AS key_name, craftsman_email AS key_email,
       CAST(NULL AS VARCHAR) AS key_description, CAST(NULL AS DECIMAL(15,2)) AS key_price,
       count(*) AS rows, min(craftsman_id) AS min_id, max(craftsman_id) AS max_id
FROM d_craftsman GROUP BY craftsman_name, craftsman_email HAVING count(*) >= 2
UNION ALL
SELECT 'customer', customer_name, customer_email, NULL, NULL, count(*), min(customer_id), max(customer_id)
FROM d_customer GROUP BY customer_name, customer_email HAVING count(*) >= 2
UNION ALL
SELECT 'product', product_name, NULL, product_description, product_price, count(*), min(product_id), max(product_id)
FROM d_product GROUP BY product_name, product_description, product_price HAVING count(*) >= 2
