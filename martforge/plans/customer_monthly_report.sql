-- Customer-by-month report over the order star, written independently of the Spark plan.
-- Views: f_order, d_customer, d_product, d_craftsman.
WITH star AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, f.order_status,
           p.product_price, p.product_type,
           strftime(f.order_created_date, '%Y-%m') AS report_period,
           date_diff('day', f.order_created_date, f.order_completion_date) AS diff_order_date
    FROM f_order f
    JOIN d_craftsman k ON f.craftsman_id = k.craftsman_id
    JOIN d_product p ON f.product_id = p.product_id
    JOIN d_customer c ON f.customer_id = c.customer_id
),
measures AS (
    SELECT customer_id, report_period,
           sum(product_price) AS money,
           count(product_price) AS priced,
           count(order_id) AS count_order,
           quantile_cont(diff_order_date, 0.5) AS med,
           count(*) FILTER (WHERE order_status = 'created') AS count_order_created,
           count(*) FILTER (WHERE order_status = 'in progress') AS count_order_in_progress,
           count(*) FILTER (WHERE order_status = 'delivery') AS count_order_delivery,
           count(*) FILTER (WHERE order_status = 'done') AS count_order_done,
           count(*) FILTER (WHERE order_status <> 'done') AS count_order_not_done
    FROM star GROUP BY customer_id, report_period
),
categories AS (
    SELECT customer_id, report_period, product_type, count(*) AS n
    FROM star GROUP BY customer_id, report_period, product_type
),
top_category AS (
    SELECT customer_id, report_period, product_type
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, report_period
                                       ORDER BY n DESC, product_type ASC NULLS LAST) AS rn
          FROM categories)
    WHERE rn = 1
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
SELECT m.customer_id,
       c.customer_name, c.customer_address, c.customer_birthday, c.customer_email,
       CAST(m.money AS DECIMAL(15, 2)) AS customer_money,
       CAST(round(m.money * 0.1) AS BIGINT) AS platform_money,
       m.count_order,
       CAST(sign(m.money) * ((2 * abs(CAST(m.money * 100 AS HUGEINT)) + m.priced) // (2 * m.priced)) / 100
            AS DECIMAL(10, 2)) AS avg_price_order,
       CAST(round(m.med, 1) AS DECIMAL(10, 1)) AS median_time_order_completed,
       t.product_type AS top_product_category,
       k.craftsman_id AS top_craftsman_id,
       m.count_order_created, m.count_order_in_progress, m.count_order_delivery,
       m.count_order_done, m.count_order_not_done,
       m.report_period
FROM measures m
JOIN top_category t ON t.customer_id = m.customer_id AND t.report_period IS NOT DISTINCT FROM m.report_period
JOIN top_craftsman k ON k.customer_id = m.customer_id
JOIN d_customer c ON c.customer_id = m.customer_id
