-- Monthly order counts beside the all-time favourite craftsman.
WITH star AS (
    SELECT f.order_id, f.customer_id, f.product_id, f.craftsman_id, f.order_created_date,
           f.order_completion_date, f.order_status, f.load_dttm AS order_load_dttm,
           c.customer_name, c.customer_address, c.customer_birthday, c.customer_email,
           c.load_dttm AS customer_load_dttm,
           p.product_price, p.product_type, p.load_dttm AS product_load_dttm,
           k.load_dttm AS craftsman_load_dttm,
           strftime(f.order_created_date, '%Y-%m') AS report_period,
           date_diff('day', f.order_created_date, f.order_completion_date) AS diff_order_date
    FROM f_order f
    JOIN d_customer c ON f.customer_id = c.customer_id
    JOIN d_product p ON f.product_id = p.product_id
    JOIN d_craftsman k ON f.craftsman_id = k.craftsman_id
),
monthly AS (
    SELECT customer_id, report_period, count(order_id) AS count_order
    FROM star GROUP BY customer_id, report_period
),
craftsmen AS (
    SELECT customer_id, craftsman_id, count(DISTINCT order_id) AS n
    FROM star GROUP BY customer_id, craftsman_id
),
top_craftsman AS (
    SELECT customer_id, craftsman_id
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, craftsman_id) AS rn
          FROM craftsmen)
    WHERE rn = 1
)
SELECT m.customer_id, m.report_period, m.count_order, k.craftsman_id AS top_craftsman_id
FROM monthly m
JOIN top_craftsman k ON k.customer_id = m.customer_id
