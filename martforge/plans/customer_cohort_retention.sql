-- Customers, orders and spend per first-order month and months since.
WITH orders AS (
    SELECT f.customer_id, date_trunc('month', f.order_created_date) AS month, p.product_price
    FROM f_order f
    JOIN d_product p USING (product_id)
    JOIN d_craftsman USING (craftsman_id)
    JOIN d_customer USING (customer_id)
    WHERE f.order_created_date IS NOT NULL
),
firsts AS (SELECT customer_id, min(month) AS cohort FROM orders GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_customers FROM firsts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_period, datediff('month', cohort, month)::INT AS months_since,
       any_value(cohort_customers) AS cohort_customers, count(DISTINCT customer_id) AS active_customers,
       count(*) AS count_order, coalesce(sum(product_price), 0)::DECIMAL(18, 2) AS customer_money
FROM orders JOIN firsts USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, month
