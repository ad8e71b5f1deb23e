-- Every fact marked by whether it has a completion date.
SELECT order_id, order_completion_date IS NOT NULL AS completed FROM f_order
