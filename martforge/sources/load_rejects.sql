-- Rows a load sets aside: orders without a parent row, and conformed feed rows with a NULL
-- natural-key value; one row per distinct rejected feed row and reason.
WITH feed2 AS (
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
           p.craftsman_id, p.craftsman_name, p.craftsman_email, p.product_id, p.product_name,
           p.product_description, p.product_price, o.customer_id, o.customer_name, o.customer_email,
           p.craftsman_address, p.craftsman_birthday, p.product_type, o.customer_address, o.customer_birthday
    FROM craft_market_orders_customers o
    JOIN craft_market_masters_products p ON o.product_id = p.product_id AND o.craftsman_id = p.craftsman_id
),
feed3 AS (
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
           k.craftsman_id, k.craftsman_name, k.craftsman_email, o.product_id, o.product_name,
           o.product_description, o.product_price, c.customer_id, c.customer_name, c.customer_email,
           k.craftsman_address, k.craftsman_birthday, o.product_type, c.customer_address, c.customer_birthday
    FROM craft_market_orders o
    JOIN craft_market_craftsmans k ON o.craftsman_id = k.craftsman_id
    JOIN craft_market_customers c ON o.customer_id = c.customer_id
),
feed4 AS (
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
           o.craftsman_id, o.craftsman_name, o.craftsman_email, o.product_id, o.product_name,
           o.product_description, o.product_price, c.customer_id, c.customer_name, c.customer_email,
           o.craftsman_address, o.craftsman_birthday, o.product_type, c.customer_address, c.customer_birthday
    FROM craft_products_orders o
    JOIN ext_customers c ON o.customer_id = c.customer_id
),
feed1 AS (
    SELECT order_id, order_created_date, order_completion_date, order_status,
           craftsman_id, craftsman_name, craftsman_email, product_id, product_name,
           product_description, product_price, customer_id, customer_name, customer_email,
           craftsman_address, craftsman_birthday, product_type, customer_address, customer_birthday
    FROM craft_market_wide
),
null_keys AS (
    SELECT DISTINCT 1 AS source, * FROM feed1
    UNION ALL SELECT DISTINCT 2, * FROM feed2
    UNION ALL SELECT DISTINCT 3, * FROM feed3
    UNION ALL SELECT DISTINCT 4, * FROM feed4
),
missing2 AS (
    SELECT DISTINCT o.* FROM craft_market_orders_customers o
    WHERE NOT EXISTS (SELECT 1 FROM craft_market_masters_products p
                      WHERE p.product_id = o.product_id AND p.craftsman_id = o.craftsman_id)
),
missing3 AS (
    SELECT DISTINCT o.* FROM craft_market_orders o
    WHERE NOT EXISTS (SELECT 1 FROM craft_market_craftsmans k WHERE k.craftsman_id = o.craftsman_id)
       OR NOT EXISTS (SELECT 1 FROM craft_market_customers c WHERE c.customer_id = o.customer_id)
),
missing4 AS (
    SELECT DISTINCT o.* FROM craft_products_orders o
    WHERE NOT EXISTS (SELECT 1 FROM ext_customers c WHERE c.customer_id = o.customer_id)
)
SELECT 2 AS source, 'missing_parent' AS reason, order_id, order_created_date FROM missing2
UNION ALL SELECT 3, 'missing_parent', order_id, order_created_date FROM missing3
UNION ALL SELECT 4, 'missing_parent', order_id, order_created_date FROM missing4
UNION ALL
SELECT source, 'null_key', order_id, order_created_date FROM null_keys
WHERE customer_name IS NULL OR customer_email IS NULL OR craftsman_name IS NULL
   OR craftsman_email IS NULL OR product_name IS NULL OR product_description IS NULL
   OR product_price IS NULL
