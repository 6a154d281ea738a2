SELECT 'craftsman' AS entity, concat_ws('|', CAST(craftsman_name AS VARCHAR), CAST(craftsman_email AS VARCHAR)) AS natural_key,
    count(*) AS n_rows, list(craftsman_id ORDER BY craftsman_id) AS ids
FROM d_craftsman GROUP BY craftsman_name, craftsman_email HAVING count(*) >= 2
UNION ALL
SELECT 'product' AS entity, concat_ws('|', CAST(product_name AS VARCHAR), CAST(product_description AS VARCHAR), CAST(product_price AS VARCHAR)) AS natural_key,
    count(*) AS n_rows, list(product_id ORDER BY product_id) AS ids
FROM d_product GROUP BY product_name, product_description, product_price HAVING count(*) >= 2
UNION ALL
SELECT 'customer' AS entity, concat_ws('|', CAST(customer_name AS VARCHAR), CAST(customer_email AS VARCHAR)) AS natural_key,
    count(*) AS n_rows, list(customer_id ORDER BY customer_id) AS ids
FROM d_customer GROUP BY customer_name, customer_email HAVING count(*) >= 2
