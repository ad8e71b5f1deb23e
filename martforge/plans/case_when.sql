-- Done and not-done indicators per fact; a NULL status gives 0 for both.
SELECT order_id,
       CASE WHEN order_status = 'done' THEN 1 ELSE 0 END AS is_done,
       CASE WHEN order_status <> 'done' THEN 1 ELSE 0 END AS is_not_done
FROM f_order
