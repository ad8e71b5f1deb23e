-- The 0/1 status indicators of every fact.
SELECT order_id,
       CASE WHEN order_status = 'created' THEN 1 ELSE 0 END AS is_created,
       CASE WHEN order_status = 'in progress' THEN 1 ELSE 0 END AS is_in_progress,
       CASE WHEN order_status = 'delivery' THEN 1 ELSE 0 END AS is_delivery,
       CASE WHEN order_status = 'done' THEN 1 ELSE 0 END AS is_done,
       CASE WHEN order_status <> 'done' THEN 1 ELSE 0 END AS is_not_done
FROM f_order
