-- Days from creation to completion of every fact.
SELECT order_id, CAST(date_diff('day', order_created_date, order_completion_date) AS INTEGER) AS diff_order_date
FROM f_order
