-- Fact natural keys (NULL equal to NULL) held by two or more orders.
SELECT product_id, craftsman_id, customer_id, order_created_date,
       count(*) AS n_orders, count(DISTINCT order_status) AS n_statuses
FROM f_order
GROUP BY product_id, craftsman_id, customer_id, order_created_date
HAVING count(*) > 1
