SELECT f.order_id,
       concat_ws(',', CASE WHEN p.product_id IS NULL THEN 'product' END,
                      CASE WHEN m.craftsman_id IS NULL THEN 'craftsman' END,
                      CASE WHEN c.customer_id IS NULL THEN 'customer' END) AS missing
FROM f_order f
LEFT JOIN (SELECT DISTINCT product_id FROM d_product) p ON p.product_id = f.product_id
LEFT JOIN (SELECT DISTINCT craftsman_id FROM d_craftsman) m ON m.craftsman_id = f.craftsman_id
LEFT JOIN (SELECT DISTINCT customer_id FROM d_customer) c ON c.customer_id = f.customer_id
WHERE p.product_id IS NULL OR m.craftsman_id IS NULL OR c.customer_id IS NULL
