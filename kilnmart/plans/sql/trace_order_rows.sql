WITH wide AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM craft_market_wide),
listed AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM craft_market_orders_customers),
registered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM craft_market_orders),
outside AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM craft_products_orders),
delivered AS (
    SELECT 'craft_market_wide' AS feed, row_no, order_id FROM wide
    UNION ALL SELECT 'craft_market_orders_customers', row_no, order_id FROM listed
    UNION ALL SELECT 'craft_market_orders', row_no, order_id FROM registered
    UNION ALL SELECT 'craft_products_orders', row_no, order_id FROM outside
),
lines AS (
    SELECT 'craft_market_wide' AS feed, row_no, order_created_date AS created, order_completion_date AS completed,
        order_status AS status, craftsman_name, craftsman_email, product_name, product_description, product_price,
        customer_name, customer_email
    FROM wide
    UNION ALL
    SELECT 'craft_market_orders_customers', row_no, o.order_created_date, o.order_completion_date, o.order_status,
        l.craftsman_name, l.craftsman_email, l.product_name, l.product_description, l.product_price,
        o.customer_name, o.customer_email
    FROM listed o JOIN craft_market_masters_products l USING (craftsman_id, product_id)
    UNION ALL
    SELECT 'craft_market_orders', row_no, o.order_created_date, o.order_completion_date, o.order_status,
        c.craftsman_name, c.craftsman_email, o.product_name, o.product_description, o.product_price,
        u.customer_name, u.customer_email
    FROM registered o JOIN craft_market_craftsmans c USING (craftsman_id) JOIN craft_market_customers u USING (customer_id)
    UNION ALL
    SELECT 'craft_products_orders', row_no, o.order_created_date, o.order_completion_date, o.order_status,
        o.craftsman_name, o.craftsman_email, o.product_name, o.product_description, o.product_price,
        u.customer_name, u.customer_email
    FROM outside o JOIN external_customers u USING (customer_id)
),
versions AS (
    SELECT *, concat_ws('|', craftsman_name, craftsman_email, product_name, product_description, product_price,
            customer_name, customer_email, created) AS fact_key,
        craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL AND product_name IS NOT NULL
            AND product_description IS NOT NULL AND product_price IS NOT NULL AND customer_name IS NOT NULL
            AND customer_email IS NOT NULL AS accepted
    FROM lines
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY accepted, fact_key ORDER BY completed DESC NULLS LAST, status DESC NULLS LAST) AS place
    FROM versions
),
known AS (
    SELECT DISTINCT concat_ws('|', c.craftsman_name, c.craftsman_email, p.product_name, p.product_description, p.product_price,
        u.customer_name, u.customer_email, f.order_created_date) AS fact_key
    FROM f_order f JOIN d_craftsman c USING (craftsman_id) JOIN d_product p USING (product_id) JOIN d_customer u USING (customer_id)
    WHERE c.craftsman_name IS NOT NULL AND c.craftsman_email IS NOT NULL
),
per_row AS (
    SELECT feed, row_no, bool_or(accepted) AS any_accepted, bool_or(accepted AND place = 1) AS wins,
        bool_or(accepted AND place = 1 AND k.fact_key IS NOT NULL) AS updates
    FROM ranked r LEFT JOIN known k ON k.fact_key = r.fact_key
    GROUP BY feed, row_no
)
SELECT d.feed AS "table", d.order_id,
    CASE WHEN p.feed IS NULL THEN 'lost' WHEN NOT any_accepted THEN 'rejected' WHEN updates THEN 'updated'
        WHEN wins THEN 'inserted' ELSE 'overruled' END AS outcome
FROM delivered d LEFT JOIN per_row p ON p.feed = d.feed AND p.row_no = d.row_no
