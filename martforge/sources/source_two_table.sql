-- Source 2: order-customer rows paired with craftsman-product rows on both ids.
SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
       p.craftsman_id, p.craftsman_name, p.craftsman_address, p.craftsman_birthday, p.craftsman_email,
       p.product_id, p.product_name, p.product_description, p.product_type, p.product_price,
       o.customer_id, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email
FROM craft_market_orders_customers o
JOIN craft_market_masters_products p
  ON o.product_id = p.product_id AND o.craftsman_id = p.craftsman_id
