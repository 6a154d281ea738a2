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
per AS (
    SELECT product_type, product_id, any_value(product_name) AS product_name,
        any_value(product_price) AS product_price, count(*) AS n_orders
    FROM units GROUP BY product_type, product_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_type ORDER BY n_orders DESC, product_id) AS rk FROM per
)
SELECT product_type, CAST(rk AS INTEGER) AS rank, product_id, product_name, product_price, n_orders
FROM ranked WHERE rk <= 10
