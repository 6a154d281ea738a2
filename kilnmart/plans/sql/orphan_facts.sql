SELECT f.order_id, concat_ws(',',
    CASE WHEN u.customer_id IS NULL THEN 'customer' END,
    CASE WHEN p.product_id IS NULL THEN 'product' END,
    CASE WHEN c.craftsman_id IS NULL THEN 'craftsman' END) AS missing
FROM f_order f
LEFT JOIN (SELECT DISTINCT customer_id FROM d_customer) u ON u.customer_id = f.customer_id
LEFT JOIN (SELECT DISTINCT product_id FROM d_product) p ON p.product_id = f.product_id
LEFT JOIN (SELECT DISTINCT craftsman_id FROM d_craftsman) c ON c.craftsman_id = f.craftsman_id
WHERE u.customer_id IS NULL OR p.product_id IS NULL OR c.craftsman_id IS NULL
