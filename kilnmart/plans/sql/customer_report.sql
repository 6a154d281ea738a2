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
metrics AS (
    SELECT customer_id, report_period,
        any_value(customer_name) AS customer_name, any_value(customer_address) AS customer_address,
        any_value(customer_birthday) AS customer_birthday, any_value(customer_email) AS customer_email,
        CAST(round(sum(product_price) - sum(product_price) * 0.1, 2) AS DECIMAL(15,2)) AS customer_money,
        CAST(round(sum(product_price) * 0.1, 0) AS BIGINT) AS platform_money,
        count(*) AS count_order,
        CAST(((2 * CAST(sum(product_price * 100) AS HUGEINT) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(10,2)) AS avg_price_order,
        CAST(round(quantile_cont(days, 0.5), 1) AS DECIMAL(10,1)) AS median_time_order_completed,
        count(*) FILTER (WHERE order_status = 'created') AS count_order_created,
    count(*) FILTER (WHERE order_status = 'in progress') AS count_order_in_progress,
    count(*) FILTER (WHERE order_status = 'delivery') AS count_order_delivery,
    count(*) FILTER (WHERE order_status = 'done') AS count_order_done,
    count(*) FILTER (WHERE order_status <> 'done') AS count_order_not_done,
        greatest(max(customer_load), max(product_load), max(craftsman_load)) AS load_dttm
    FROM units GROUP BY customer_id, report_period
),
cat AS (
    SELECT customer_id, report_period, product_type,
        row_number() OVER (PARTITION BY customer_id, report_period ORDER BY count(*) DESC, product_type) AS rn
    FROM units GROUP BY customer_id, report_period, product_type
),
master AS (
    SELECT customer_id, report_period, craftsman_name,
        row_number() OVER (PARTITION BY customer_id, report_period ORDER BY count(*) DESC, craftsman_id, craftsman_name) AS rn
    FROM units GROUP BY customer_id, report_period, craftsman_id, craftsman_name
)
SELECT row_number() OVER (ORDER BY m.customer_id, m.report_period) AS id,
    m.customer_id, m.customer_name, m.customer_address, m.customer_birthday, m.customer_email,
    m.customer_money, m.platform_money, m.count_order, m.avg_price_order, m.median_time_order_completed,
    c.product_type AS top_product_category, t.craftsman_name AS top_master,
    m.count_order_created, m.count_order_in_progress, m.count_order_delivery, m.count_order_done,
    m.count_order_not_done, m.report_period, m.load_dttm
FROM metrics m
JOIN cat c ON c.customer_id = m.customer_id AND c.report_period = m.report_period AND c.rn = 1
JOIN master t ON t.customer_id = m.customer_id AND t.report_period = m.report_period AND t.rn = 1
