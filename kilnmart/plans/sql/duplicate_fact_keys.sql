SELECT product_id, craftsman_id, customer_id, order_created_date, count(*) AS n_rows, min(order_id) AS min_order_id, max(order_id) AS max_order_id
FROM f_order GROUP BY ALL HAVING count(*) >= 2
