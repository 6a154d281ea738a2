WITH lags AS (
    SELECT strftime(order_created_date, '%Y-%m') AS report_period,
        CAST(CAST(load_dttm AS DATE) - order_created_date AS INTEGER) AS lag
    FROM f_order
)
SELECT report_period,
    CASE WHEN lag <= 1 THEN '0-1' WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30'
         WHEN lag <= 90 THEN '31-90' ELSE '>90' END AS band,
    count(*) AS n_orders
FROM lags GROUP BY 1, 2
