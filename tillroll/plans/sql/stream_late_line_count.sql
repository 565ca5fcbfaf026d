SELECT CAST(count(*) AS BIGINT) AS late_lines
FROM order_detail
WHERE is_rrp_sale = 1 AND is_effective IS TRUE
  AND NOT coalesce(load_time < CAST(date_id AS TIMESTAMP) + INTERVAL 72 HOUR, false)
