-- The order fact as stored.
SELECT order_id, product_id, craftsman_id, customer_id, order_created_date,
       order_completion_date, order_status, load_dttm
FROM f_order
