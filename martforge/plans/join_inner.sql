-- Each fact with its customer's name and email.
SELECT f.order_id, f.customer_id, c.customer_name, c.customer_email
FROM f_order f
JOIN d_customer c ON f.customer_id = c.customer_id
