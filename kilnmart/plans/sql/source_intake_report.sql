SELECT 'craft_market_wide' AS "table", count(*) AS row_count,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM craft_market_wide)) AS repeated_rows,
    count(*) FILTER (WHERE order_id IS NULL OR craftsman_id IS NULL OR product_id IS NULL OR customer_id IS NULL) AS null_id_rows,
    count(*) FILTER (WHERE craftsman_name IS NULL OR craftsman_email IS NULL OR product_name IS NULL OR product_description IS NULL OR product_price IS NULL OR customer_name IS NULL OR customer_email IS NULL) AS null_key_rows
FROM craft_market_wide
UNION ALL
SELECT 'craft_market_masters_products' AS "table", count(*) AS row_count,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM craft_market_masters_products)) AS repeated_rows,
    count(*) FILTER (WHERE craftsman_id IS NULL OR product_id IS NULL) AS null_id_rows,
    count(*) FILTER (WHERE craftsman_name IS NULL OR craftsman_email IS NULL OR product_name IS NULL OR product_description IS NULL OR product_price IS NULL) AS null_key_rows
FROM craft_market_masters_products
UNION ALL
SELECT 'craft_market_orders_customers' AS "table", count(*) AS row_count,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM craft_market_orders_customers)) AS repeated_rows,
    count(*) FILTER (WHERE order_id IS NULL OR craftsman_id IS NULL OR product_id IS NULL OR customer_id IS NULL) AS null_id_rows,
    count(*) FILTER (WHERE customer_name IS NULL OR customer_email IS NULL) AS null_key_rows
FROM craft_market_orders_customers
UNION ALL
SELECT 'craft_market_orders' AS "table", count(*) AS row_count,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM craft_market_orders)) AS repeated_rows,
    count(*) FILTER (WHERE order_id IS NULL OR craftsman_id IS NULL OR product_id IS NULL OR customer_id IS NULL) AS null_id_rows,
    count(*) FILTER (WHERE product_name IS NULL OR product_description IS NULL OR product_price IS NULL) AS null_key_rows
FROM craft_market_orders
UNION ALL
SELECT 'craft_market_craftsmans' AS "table", count(*) AS row_count,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM craft_market_craftsmans)) AS repeated_rows,
    count(*) FILTER (WHERE craftsman_id IS NULL) AS null_id_rows,
    count(*) FILTER (WHERE craftsman_name IS NULL OR craftsman_email IS NULL) AS null_key_rows
FROM craft_market_craftsmans
UNION ALL
SELECT 'craft_market_customers' AS "table", count(*) AS row_count,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM craft_market_customers)) AS repeated_rows,
    count(*) FILTER (WHERE customer_id IS NULL) AS null_id_rows,
    count(*) FILTER (WHERE customer_name IS NULL OR customer_email IS NULL) AS null_key_rows
FROM craft_market_customers
UNION ALL
SELECT 'craft_products_orders' AS "table", count(*) AS row_count,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM craft_products_orders)) AS repeated_rows,
    count(*) FILTER (WHERE order_id IS NULL OR craftsman_id IS NULL OR product_id IS NULL OR customer_id IS NULL) AS null_id_rows,
    count(*) FILTER (WHERE craftsman_name IS NULL OR craftsman_email IS NULL OR product_name IS NULL OR product_description IS NULL OR product_price IS NULL) AS null_key_rows
FROM craft_products_orders
UNION ALL
SELECT 'external_customers' AS "table", count(*) AS row_count,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM external_customers)) AS repeated_rows,
    count(*) FILTER (WHERE customer_id IS NULL) AS null_id_rows,
    count(*) FILTER (WHERE customer_name IS NULL OR customer_email IS NULL) AS null_key_rows
FROM external_customers
