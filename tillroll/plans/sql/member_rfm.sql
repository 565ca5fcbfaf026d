SELECT member_id, max(date_id) AS last_date,
       CAST(DATE '2025-07-01' - max(date_id) AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS orders, CAST(sum(rrp_amount) AS DECIMAL(28,2)) AS amount
FROM (SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE) AS p WHERE member_id IS NOT NULL AND date_id < DATE '2025-07-01' GROUP BY member_id
