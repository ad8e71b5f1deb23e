-- Latest fact stamp per customer row, or 1900-01-01 for customers without facts.
SELECT c.customer_id, coalesce(l.last_order_load, TIMESTAMP '1900-01-01 00:00:00') AS last_order_load
FROM d_customer c
LEFT JOIN (SELECT customer_id, max(load_dttm) AS last_order_load FROM f_order GROUP BY customer_id) l
       ON c.customer_id = l.customer_id
