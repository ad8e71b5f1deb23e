-- Every fact column plus completion days and reporting month.
SELECT *, CAST(date_diff('day', order_created_date, order_completion_date) AS INTEGER) AS diff_order_date,
       strftime(order_created_date, '%Y-%m') AS report_period
FROM f_order
