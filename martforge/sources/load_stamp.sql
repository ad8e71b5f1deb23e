-- The conformed extract with every row stamped by the run's fixed load stamp.
SELECT *, TIMESTAMP '2025-07-01 03:00:00' AS load_dttm FROM (
SELECT DISTINCT * FROM (
    SELECT order_id, order_created_date, order_completion_date, order_status,
           craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email,
           product_id, product_name, product_description, product_type, product_price,
           customer_id, customer_name, customer_address, customer_birthday, customer_email
    FROM craft_market_wide
    UNION ALL
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
           p.craftsman_id, p.craftsman_name, p.craftsman_address, p.craftsman_birthday, p.craftsman_email,
           p.product_id, p.product_name, p.product_description, p.product_type, p.product_price,
           o.customer_id, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email
    FROM craft_market_orders_customers o
    JOIN craft_market_masters_products p ON o.product_id = p.product_id AND o.craftsman_id = p.craftsman_id
    UNION ALL
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
           k.craftsman_id, k.craftsman_name, k.craftsman_address, k.craftsman_birthday, k.craftsman_email,
           o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
           c.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email
    FROM craft_market_orders o
    JOIN craft_market_craftsmans k ON o.craftsman_id = k.craftsman_id
    JOIN craft_market_customers c ON o.customer_id = c.customer_id
    UNION ALL
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
           o.craftsman_id, o.craftsman_name, o.craftsman_address, o.craftsman_birthday, o.craftsman_email,
           o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
           c.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email
    FROM craft_products_orders o
    JOIN ext_customers c ON o.customer_id = c.customer_id
)
)
