SELECT store_code, date_id, count(*) AS lines, CAST(sum(sales_qty) AS BIGINT) AS units,
       CAST(sum(rrp_amount) AS DECIMAL(28,2)) AS amount
FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE AND load_time < CAST(date_id AS TIMESTAMP) + INTERVAL 72 HOUR GROUP BY 1, 2
