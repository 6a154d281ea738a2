WITH units AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, f.product_id, f.order_status,
           f.order_created_date, f.order_completion_date, f.load_dttm AS fact_load,
           strftime(f.order_created_date, '%Y-%m') AS report_period,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days,
           p.product_type, p.product_price, p.product_name, c.craftsman_name, c.craftsman_email,
           cu.customer_name, cu.customer_address, cu.customer_birthday, cu.customer_email,
           cu.load_dttm AS customer_load, p.load_dttm AS product_load, c.load_dttm AS craftsman_load
    FROM f_order f
    JOIN d_customer cu ON cu.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
    JOIN d_craftsman c ON c.craftsman_id = f.craftsman_id
),
since AS (SELECT date_trunc('month', max(load_dttm)) AS w FROM f_order),
delta AS (
    SELECT u.* FROM units u, since
    WHERE u.fact_load > since.w OR u.customer_load > since.w
       OR u.product_load > since.w OR u.craftsman_load > since.w
)
SELECT order_id, customer_id, report_period FROM units
WHERE customer_id IN (SELECT customer_id FROM delta)
