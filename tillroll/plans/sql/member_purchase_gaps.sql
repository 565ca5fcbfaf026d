WITH d AS (SELECT DISTINCT member_id, date_id AS purchase_date FROM (SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE) AS p WHERE member_id IS NOT NULL)
SELECT member_id, purchase_date, prev_date, CAST(purchase_date - prev_date AS INTEGER) AS gap_days
FROM (SELECT *, lag(purchase_date) OVER (PARTITION BY member_id ORDER BY purchase_date) AS prev_date FROM d) AS g
