-- Facts whose product, craftsman or customer id has no dimension row.
SELECT order_id, 'product' AS missing FROM f_order f
WHERE NOT EXISTS (SELECT 1 FROM d_product d WHERE d.product_id = f.product_id)
UNION ALL
SELECT order_id, 'craftsman' FROM f_order f
WHERE NOT EXISTS (SELECT 1 FROM d_craftsman d WHERE d.craftsman_id = f.craftsman_id)
UNION ALL
SELECT order_id, 'customer' FROM f_order f
WHERE NOT EXISTS (SELECT 1 FROM d_customer d WHERE d.customer_id = f.customer_id)
