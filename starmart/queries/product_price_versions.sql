SELECT product_name, product_description, count(DISTINCT product_price) AS versions,
       min(product_price) AS min_price, max(product_price) AS max_price, count(*) AS rows
FROM d_product
WHERE product_name IS NOT NULL AND product_description IS NOT NULL
GROUP BY product_name, product_description
HAVING count(DISTINCT product_price) >= 2
