-- Latest load stamp per warehouse table and overall.
WITH m AS (
    SELECT (SELECT max(load_dttm) FROM f_order) AS f_order_max,
           (SELECT max(load_dttm) FROM d_customer) AS d_customer_max,
           (SELECT max(load_dttm) FROM d_product) AS d_product_max,
           (SELECT max(load_dttm) FROM d_craftsman) AS d_craftsman_max
)
SELECT *, greatest(f_order_max, d_customer_max, d_product_max, d_craftsman_max) AS overall_max FROM m
