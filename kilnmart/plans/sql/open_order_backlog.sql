WITH as_of AS (SELECT CAST(max(load_dttm) AS DATE) AS d FROM f_order),
open_orders AS (
    SELECT f.craftsman_id, f.order_status, CAST(as_of.d - f.order_created_date AS INTEGER) AS age
    FROM f_order f JOIN d_craftsman c ON c.craftsman_id = f.craftsman_id, as_of
    WHERE f.order_status IS DISTINCT FROM 'done'
)
SELECT craftsman_id, order_status,
    CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE '>90' END AS band,
    count(*) AS n_orders
FROM open_orders GROUP BY 1, 2, 3
