-- Mean price per customer and month, rounded half up to cents in exact integer arithmetic.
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
), measures AS (
    SELECT customer_id, report_period,
           sum(product_price) AS money, count(product_price) AS priced, count(order_id) AS count_order,
           quantile_cont(diff_order_date, 0.5) AS med,
           count(*) FILTER (WHERE order_status = 'created') AS count_order_created,
           count(*) FILTER (WHERE order_status = 'in progress') AS count_order_in_progress,
           count(*) FILTER (WHERE order_status = 'delivery') AS count_order_delivery,
           count(*) FILTER (WHERE order_status = 'done') AS count_order_done,
           count(*) FILTER (WHERE order_status <> 'done') AS count_order_not_done
    FROM star GROUP BY customer_id, report_period
)
SELECT customer_id, report_period,
       CAST(sign(money) * ((2 * abs(CAST(money * 100 AS HUGEINT)) + priced) // (2 * priced)) / 100
            AS DECIMAL(10, 2)) AS avg_price_order
FROM measures
