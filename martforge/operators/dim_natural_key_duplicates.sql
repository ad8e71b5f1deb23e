-- Dimension rows sharing a natural key (NULL equal to NULL) with another row.
SELECT 'customer' AS dimension, customer_name AS key_name, customer_email AS key_second,
       CAST(NULL AS DECIMAL(15, 2)) AS key_price, count(*) AS n_rows,
       min(customer_id) AS min_id, max(customer_id) AS max_id
FROM d_customer GROUP BY customer_name, customer_email HAVING count(*) > 1
UNION ALL
SELECT 'craftsman', craftsman_name, craftsman_email, NULL, count(*), min(craftsman_id), max(craftsman_id)
FROM d_craftsman GROUP BY craftsman_name, craftsman_email HAVING count(*) > 1
UNION ALL
SELECT 'product', product_name, product_description, product_price, count(*), min(product_id), max(product_id)
FROM d_product GROUP BY product_name, product_description, product_price HAVING count(*) > 1
