SELECT order_id, count(*) AS lines, CAST(sum(sales_qty) AS BIGINT) AS units,
       CAST(sum(rrp_amount) AS DECIMAL(28,2)) AS amount, max(load_time) AS last_load_time
FROM order_detail WHERE is_rrp_sale = 1 GROUP BY order_id
