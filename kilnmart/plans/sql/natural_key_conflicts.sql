WITH lines AS (
SELECT order_id, order_created_date, order_completion_date, order_status, craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, product_id, product_name, product_description, product_type, product_price, customer_id, customer_name, customer_address, customer_birthday, customer_email FROM craft_market_wide
UNION
SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status, l.craftsman_id, l.craftsman_name, l.craftsman_address, l.craftsman_birthday, l.craftsman_email, l.product_id, l.product_name, l.product_description, l.product_type, l.product_price, o.customer_id, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email
FROM craft_market_orders_customers o JOIN craft_market_masters_products l
  ON o.craftsman_id = l.craftsman_id AND o.product_id = l.product_id
UNION
SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status, c.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email, o.product_id, o.product_name, o.product_description, o.product_type, o.product_price, u.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email
FROM craft_market_orders o JOIN craft_market_craftsmans c ON o.craftsman_id = c.craftsman_id
  JOIN craft_market_customers u ON o.customer_id = u.customer_id
UNION
SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status, o.craftsman_id, o.craftsman_name, o.craftsman_address, o.craftsman_birthday, o.craftsman_email, o.product_id, o.product_name, o.product_description, o.product_type, o.product_price, u.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email
FROM craft_products_orders o JOIN external_customers u ON o.customer_id = u.customer_id
),
accepted AS (SELECT * FROM lines WHERE NOT (craftsman_name IS NULL OR craftsman_email IS NULL OR product_name IS NULL OR product_description IS NULL OR product_price IS NULL OR customer_name IS NULL OR customer_email IS NULL))
SELECT 'craftsman' AS entity, concat_ws('|', CAST(craftsman_name AS VARCHAR), CAST(craftsman_email AS VARCHAR)) AS natural_key,
    count(*) AS n_versions, CAST(sum(n) AS BIGINT) AS n_lines
FROM (SELECT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday, count(*) AS n FROM accepted GROUP BY ALL)
GROUP BY craftsman_name, craftsman_email HAVING count(*) >= 2
UNION ALL
SELECT 'customer' AS entity, concat_ws('|', CAST(customer_name AS VARCHAR), CAST(customer_email AS VARCHAR)) AS natural_key,
    count(*) AS n_versions, CAST(sum(n) AS BIGINT) AS n_lines
FROM (SELECT customer_name, customer_email, customer_address, customer_birthday, count(*) AS n FROM accepted GROUP BY ALL)
GROUP BY customer_name, customer_email HAVING count(*) >= 2
UNION ALL
SELECT 'product' AS entity, concat_ws('|', CAST(product_name AS VARCHAR), CAST(product_description AS VARCHAR), CAST(product_price AS VARCHAR)) AS natural_key,
    count(*) AS n_versions, CAST(sum(n) AS BIGINT) AS n_lines
FROM (SELECT product_name, product_description, product_price, product_type, count(*) AS n FROM accepted GROUP BY ALL)
GROUP BY product_name, product_description, product_price HAVING count(*) >= 2
