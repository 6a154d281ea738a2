SELECT order_id, 'completed_before_created' AS rule FROM f_order WHERE order_completion_date < order_created_date
UNION ALL
SELECT order_id, 'done_without_completion' FROM f_order WHERE order_status = 'done' AND order_completion_date IS NULL
UNION ALL
SELECT order_id, 'completion_not_done' FROM f_order
WHERE order_completion_date IS NOT NULL AND order_status IS DISTINCT FROM 'done'
UNION ALL
SELECT order_id, 'created_after_load' FROM f_order WHERE order_created_date > CAST(load_dttm AS DATE)
