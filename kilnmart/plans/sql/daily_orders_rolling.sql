WITH daily AS (
    SELECT order_created_date AS day, count(*) AS n FROM f_order GROUP BY 1
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(order_created_date), max(order_created_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM f_order
)
SELECT c.day, coalesce(d.n, 0) AS n_orders,
    (SELECT coalesce(sum(n), 0) FROM daily x WHERE x.day BETWEEN c.day - 6 AND c.day) AS n_orders_7d
FROM calendar c LEFT JOIN daily d ON d.day = c.day
