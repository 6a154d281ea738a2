WITH units AS (
    SELECT p.product_type, f.craftsman_id, f.order_created_date AS created, p.product_price, f.order_status,
        f.order_completion_date - f.order_created_date AS days
    FROM f_order f
    JOIN d_customer USING (customer_id) JOIN d_product p USING (product_id) JOIN d_craftsman USING (craftsman_id)
),
placed AS (
    SELECT *, unnest([strftime(created, '%Y-%m'), concat(year(created), '-Q', quarter(created)),
        CAST(year(created) AS VARCHAR), 'all']) AS period
    FROM units
)
SELECT product_type, craftsman_id, period, count(*) AS n_orders, CAST(sum(product_price) AS DECIMAL(25,2)) AS gross,
    count(*) FILTER (WHERE order_status = 'done') AS n_done,
    CAST(round(quantile_cont(days, 0.5), 1) AS DECIMAL(10,1)) AS median_days
FROM placed
GROUP BY GROUPING SETS ((product_type, craftsman_id, period), (product_type, period), (craftsman_id, period), (period))
