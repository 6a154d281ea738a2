SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status, l.craftsman_id, l.craftsman_name, l.craftsman_address, l.craftsman_birthday, l.craftsman_email, l.product_id, l.product_name, l.product_description, l.product_type, l.product_price, o.customer_id, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email
FROM craft_market_orders_customers o JOIN craft_market_masters_products l
  ON o.craftsman_id = l.craftsman_id AND o.product_id = l.product_id
