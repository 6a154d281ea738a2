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
cat AS (
    SELECT craftsman_id, report_period, product_type,
        row_number() OVER (PARTITION BY craftsman_id, report_period ORDER BY count(*) DESC, product_type) AS rn
    FROM units GROUP BY craftsman_id, report_period, product_type
)
SELECT u.craftsman_id, u.report_period, any_value(u.craftsman_name) AS craftsman_name,
    any_value(u.craftsman_email) AS craftsman_email,
    CAST(round(sum(product_price) - sum(product_price) * 0.1, 2) AS DECIMAL(15,2)) AS craftsman_money,
    CAST(round(sum(product_price) * 0.1, 0) AS BIGINT) AS platform_money,
    count(*) AS count_order, CAST(((2 * CAST(sum(product_price * 100) AS HUGEINT) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(10,2)) AS avg_price_order, CAST(round(quantile_cont(days, 0.5), 1) AS DECIMAL(10,1)) AS median_time_order_completed,
    any_value(c.product_type) AS top_product_category,
    count(DISTINCT customer_id) AS count_customers,
    count(*) FILTER (WHERE order_status = 'done') AS count_order_done,
    count(*) FILTER (WHERE order_status <> 'done') AS count_order_not_done
FROM units u JOIN cat c ON c.craftsman_id = u.craftsman_id AND c.report_period = u.report_period AND c.rn = 1
GROUP BY u.craftsman_id, u.report_period
