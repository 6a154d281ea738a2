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
    SELECT report_period, craftsman_id, craftsman_name, sum(product_price) AS gross
    FROM units GROUP BY report_period, craftsman_id, craftsman_name
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY report_period ORDER BY gross DESC, craftsman_id) AS rk,
        sum(gross) OVER (PARTITION BY report_period) AS month_gross
    FROM per
)
SELECT report_period, CAST(rk AS INTEGER) AS rank, craftsman_id, craftsman_name,
    CAST(gross AS DECIMAL(25,2)) AS gross, CAST(gross AS DOUBLE) / CAST(month_gross AS DOUBLE) AS share
FROM ranked WHERE rk <= 10
