WITH lines AS (
SELECT order_id, order_created_date, order_completion_date, order_status, craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, product_id, product_name, product_description, product_type, product_price, customer_id, customer_name, customer_address, customer_birthday, customer_email FROM craft_market_wide
UNION
SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status, l.craftsman_id, l.craftsman_name, l.craftsman_address, l.craftsman_birthday, l.craftsman_email, l.product_id, l.product_name, l.product_description, l.product_type, l.product_price, o.customer_id, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email
FROM craft_market_orders_customers o JOIN craft_market_masters_products l
  ON o.craftsman_id = l.craftsman_id AND o.product_id = l.product_id
UNION
SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status, c.craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email, o.product_id, o.product_name, o.product_description, o.product_type, o.product_price, u.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email
FROM craft_market_orders o JOIN craft_market_craftsmans c ON o.craftsman_id = c.craftsman_id
  JOIN craft_market_customers u ON o.customer_id = u.customer_id
UNION
SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status, o.craftsman_id, o.craftsman_name, o.craftsman_address, o.craftsman_birthday, o.craftsman_email, o.product_id, o.product_name, o.product_description, o.product_type, o.product_price, u.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email
FROM craft_products_orders o JOIN external_customers u ON o.customer_id = u.customer_id
),
accepted AS (SELECT * FROM lines WHERE NOT (craftsman_name IS NULL OR craftsman_email IS NULL OR product_name IS NULL OR product_description IS NULL OR product_price IS NULL OR customer_name IS NULL OR customer_email IS NULL)),
load_time AS (
    SELECT CAST(max(d) + INTERVAL 1 DAY AS TIMESTAMP) AS t FROM (
        SELECT max(order_created_date) AS d FROM craft_market_wide
        UNION ALL SELECT max(order_created_date) FROM craft_market_orders_customers
        UNION ALL SELECT max(order_created_date) FROM craft_market_orders
        UNION ALL SELECT max(order_created_date) FROM craft_products_orders)
),
chosen_craftsman AS (
    SELECT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday FROM (
        SELECT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday,
            row_number() OVER (PARTITION BY craftsman_name, craftsman_email ORDER BY craftsman_address DESC NULLS LAST, craftsman_birthday DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday FROM accepted)
    ) WHERE rn = 1
),
m_craftsman AS (
    SELECT d.craftsman_id, d.craftsman_name, CASE WHEN c.craftsman_name IS NOT NULL THEN c.craftsman_address ELSE d.craftsman_address END AS craftsman_address, CASE WHEN c.craftsman_name IS NOT NULL THEN c.craftsman_birthday ELSE d.craftsman_birthday END AS craftsman_birthday, d.craftsman_email, CASE WHEN c.craftsman_name IS NOT NULL THEN (SELECT t FROM load_time) ELSE d.load_dttm END AS load_dttm
    FROM d_craftsman d LEFT JOIN chosen_craftsman c ON d.craftsman_name = c.craftsman_name AND d.craftsman_email = c.craftsman_email
    UNION ALL
    SELECT (SELECT coalesce(max(craftsman_id), 0) FROM d_craftsman) + row_number() OVER (ORDER BY c.craftsman_name, c.craftsman_email) AS craftsman_id, c.craftsman_name, c.craftsman_address, c.craftsman_birthday, c.craftsman_email, (SELECT t FROM load_time) AS load_dttm
    FROM chosen_craftsman c WHERE NOT EXISTS (SELECT 1 FROM d_craftsman d WHERE d.craftsman_name = c.craftsman_name AND d.craftsman_email = c.craftsman_email)
),
chosen_product AS (
    SELECT product_name, product_description, product_price, product_type FROM (
        SELECT product_name, product_description, product_price, product_type,
            row_number() OVER (PARTITION BY product_name, product_description, product_price ORDER BY product_type DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT product_name, product_description, product_price, product_type FROM accepted)
    ) WHERE rn = 1
),
m_product AS (
    SELECT d.product_id, d.product_name, d.product_description, CASE WHEN c.product_name IS NOT NULL THEN c.product_type ELSE d.product_type END AS product_type, d.product_price, CASE WHEN c.product_name IS NOT NULL THEN (SELECT t FROM load_time) ELSE d.load_dttm END AS load_dttm
    FROM d_product d LEFT JOIN chosen_product c ON d.product_name = c.product_name AND d.product_description = c.product_description AND d.product_price = c.product_price
    UNION ALL
    SELECT (SELECT coalesce(max(product_id), 0) FROM d_product) + row_number() OVER (ORDER BY c.product_name, c.product_description, c.product_price) AS product_id, c.product_name, c.product_description, c.product_type, c.product_price, (SELECT t FROM load_time) AS load_dttm
    FROM chosen_product c WHERE NOT EXISTS (SELECT 1 FROM d_product d WHERE d.product_name = c.product_name AND d.product_description = c.product_description AND d.product_price = c.product_price)
),
chosen_customer AS (
    SELECT customer_name, customer_email, customer_address, customer_birthday FROM (
        SELECT customer_name, customer_email, customer_address, customer_birthday,
            row_number() OVER (PARTITION BY customer_name, customer_email ORDER BY customer_address DESC NULLS LAST, customer_birthday DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT customer_name, customer_email, customer_address, customer_birthday FROM accepted)
    ) WHERE rn = 1
),
m_customer AS (
    SELECT d.customer_id, d.customer_name, CASE WHEN c.customer_name IS NOT NULL THEN c.customer_address ELSE d.customer_address END AS customer_address, CASE WHEN c.customer_name IS NOT NULL THEN c.customer_birthday ELSE d.customer_birthday END AS customer_birthday, d.customer_email, CASE WHEN c.customer_name IS NOT NULL THEN (SELECT t FROM load_time) ELSE d.load_dttm END AS load_dttm
    FROM d_customer d LEFT JOIN chosen_customer c ON d.customer_name = c.customer_name AND d.customer_email = c.customer_email
    UNION ALL
    SELECT (SELECT coalesce(max(customer_id), 0) FROM d_customer) + row_number() OVER (ORDER BY c.customer_name, c.customer_email) AS customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email, (SELECT t FROM load_time) AS load_dttm
    FROM chosen_customer c WHERE NOT EXISTS (SELECT 1 FROM d_customer d WHERE d.customer_name = c.customer_name AND d.customer_email = c.customer_email)
),
resolved AS (
    SELECT p.product_id, c.craftsman_id, u.customer_id, l.order_created_date, l.order_completion_date,
        l.order_status, l.order_id AS source_order_id
    FROM accepted l
    JOIN m_craftsman c ON c.craftsman_name = l.craftsman_name AND c.craftsman_email = l.craftsman_email
    JOIN m_product p ON p.product_name = l.product_name AND p.product_description = l.product_description
        AND p.product_price = l.product_price
    JOIN m_customer u ON u.customer_name = l.customer_name AND u.customer_email = l.customer_email
),
chosen_f AS (
    SELECT product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, craftsman_id, customer_id, order_created_date
            ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
        FROM resolved
    ) WHERE rn = 1
),
m_fact AS (
    SELECT f.order_id, f.product_id, f.craftsman_id, f.customer_id, f.order_created_date,
        CASE WHEN c.product_id IS NOT NULL THEN c.order_completion_date ELSE f.order_completion_date END AS order_completion_date,
        CASE WHEN c.product_id IS NOT NULL THEN c.order_status ELSE f.order_status END AS order_status,
        CASE WHEN c.product_id IS NOT NULL THEN (SELECT t FROM load_time) ELSE f.load_dttm END AS load_dttm
    FROM f_order f LEFT JOIN chosen_f c ON f.product_id = c.product_id AND f.craftsman_id = c.craftsman_id AND f.customer_id = c.customer_id AND f.order_created_date = c.order_created_date
    UNION ALL
    SELECT (SELECT coalesce(max(order_id), 0) FROM f_order)
            + row_number() OVER (ORDER BY c.product_id, c.craftsman_id, c.customer_id, c.order_created_date) AS order_id,
        c.product_id, c.craftsman_id, c.customer_id, c.order_created_date, c.order_completion_date,
        c.order_status, (SELECT t FROM load_time) AS load_dttm
    FROM chosen_f c WHERE NOT EXISTS (SELECT 1 FROM f_order f WHERE f.product_id = c.product_id AND f.craftsman_id = c.craftsman_id AND f.customer_id = c.customer_id AND f.order_created_date = c.order_created_date)
)
SELECT 'craftsman' AS entity, d.craftsman_id AS id, 'craftsman_address' AS attribute, CAST(d.craftsman_address AS VARCHAR) AS old_value,
    CAST(c.craftsman_address AS VARCHAR) AS new_value
FROM d_craftsman d JOIN chosen_craftsman c ON d.craftsman_name = c.craftsman_name AND d.craftsman_email = c.craftsman_email WHERE d.craftsman_address IS DISTINCT FROM c.craftsman_address
UNION ALL
SELECT 'craftsman' AS entity, d.craftsman_id AS id, 'craftsman_birthday' AS attribute, CAST(d.craftsman_birthday AS VARCHAR) AS old_value,
    CAST(c.craftsman_birthday AS VARCHAR) AS new_value
FROM d_craftsman d JOIN chosen_craftsman c ON d.craftsman_name = c.craftsman_name AND d.craftsman_email = c.craftsman_email WHERE d.craftsman_birthday IS DISTINCT FROM c.craftsman_birthday
UNION ALL
SELECT 'product' AS entity, d.product_id AS id, 'product_type' AS attribute, CAST(d.product_type AS VARCHAR) AS old_value,
    CAST(c.product_type AS VARCHAR) AS new_value
FROM d_product d JOIN chosen_product c ON d.product_name = c.product_name AND d.product_description = c.product_description AND d.product_price = c.product_price WHERE d.product_type IS DISTINCT FROM c.product_type
UNION ALL
SELECT 'customer' AS entity, d.customer_id AS id, 'customer_address' AS attribute, CAST(d.customer_address AS VARCHAR) AS old_value,
    CAST(c.customer_address AS VARCHAR) AS new_value
FROM d_customer d JOIN chosen_customer c ON d.customer_name = c.customer_name AND d.customer_email = c.customer_email WHERE d.customer_address IS DISTINCT FROM c.customer_address
UNION ALL
SELECT 'customer' AS entity, d.customer_id AS id, 'customer_birthday' AS attribute, CAST(d.customer_birthday AS VARCHAR) AS old_value,
    CAST(c.customer_birthday AS VARCHAR) AS new_value
FROM d_customer d JOIN chosen_customer c ON d.customer_name = c.customer_name AND d.customer_email = c.customer_email WHERE d.customer_birthday IS DISTINCT FROM c.customer_birthday
