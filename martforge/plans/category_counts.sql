-- Orders per customer, month and product type.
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
), categories AS (
    SELECT customer_id, report_period, product_type, count(*) AS n_orders
    FROM star GROUP BY customer_id, report_period, product_type
)
SELECT * FROM categories
