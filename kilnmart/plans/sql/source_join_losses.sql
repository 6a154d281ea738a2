WITH l AS (SELECT craftsman_id, product_id, count(*) AS m FROM craft_market_masters_products
           WHERE craftsman_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
c AS (SELECT craftsman_id, count(*) AS m FROM craft_market_craftsmans WHERE craftsman_id IS NOT NULL GROUP BY ALL),
u AS (SELECT customer_id, count(*) AS m FROM craft_market_customers WHERE customer_id IS NOT NULL GROUP BY ALL),
e AS (SELECT customer_id, count(*) AS m FROM external_customers WHERE customer_id IS NOT NULL GROUP BY ALL),
per_row AS (
    SELECT 'craft_market_orders_customers' AS t, coalesce(l.m, 0) AS n
    FROM craft_market_orders_customers o LEFT JOIN l ON l.craftsman_id = o.craftsman_id AND l.product_id = o.product_id
    UNION ALL
    SELECT 'craft_market_orders', coalesce(c.m, 0) * coalesce(u.m, 0)
    FROM craft_market_orders o LEFT JOIN c ON c.craftsman_id = o.craftsman_id LEFT JOIN u ON u.customer_id = o.customer_id
    UNION ALL
    SELECT 'craft_products_orders', coalesce(e.m, 0)
    FROM craft_products_orders o LEFT JOIN e ON e.customer_id = o.customer_id
)
SELECT t AS "table", count(*) AS n_orders, count(*) FILTER (WHERE n = 0) AS n_lost,
    count(*) FILTER (WHERE n >= 2) AS n_multiplied
FROM per_row GROUP BY t
