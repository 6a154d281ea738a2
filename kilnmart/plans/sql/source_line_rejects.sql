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
)
SELECT *, concat_ws(',',
    CASE WHEN craftsman_name IS NULL THEN 'craftsman_name' END,
    CASE WHEN craftsman_email IS NULL THEN 'craftsman_email' END,
    CASE WHEN product_name IS NULL THEN 'product_name' END,
    CASE WHEN product_description IS NULL THEN 'product_description' END,
    CASE WHEN product_price IS NULL THEN 'product_price' END,
    CASE WHEN customer_name IS NULL THEN 'customer_name' END,
    CASE WHEN customer_email IS NULL THEN 'customer_email' END) AS null_keys
FROM lines WHERE craftsman_name IS NULL OR craftsman_email IS NULL OR product_name IS NULL OR product_description IS NULL OR product_price IS NULL OR customer_name IS NULL OR customer_email IS NULL
