WITH bought AS (
    SELECT DISTINCT member_id, order_id, store_code, paid_at FROM order_detail
    WHERE is_rrp_sale = 1 AND is_effective AND member_id IS NOT NULL AND paid_at IS NOT NULL),
located AS (SELECT DISTINCT store_code, city_cn FROM store_info WHERE city_cn IS NOT NULL),
apart AS (
    SELECT a.store_code, b.store_code AS other
    FROM (SELECT DISTINCT store_code FROM located) a, (SELECT DISTINCT store_code FROM located) b
    WHERE NOT EXISTS (SELECT 1 FROM located x JOIN located y USING (city_cn)
                      WHERE x.store_code = a.store_code AND y.store_code = b.store_code)),
conflicting AS (
    SELECT DISTINCT p.member_id, p.order_id, p.store_code, p.paid_at
    FROM bought p JOIN bought q ON q.member_id = p.member_id
     AND q.paid_at BETWEEN p.paid_at - INTERVAL 60 MINUTE AND p.paid_at + INTERVAL 60 MINUTE
    JOIN apart ON apart.store_code = p.store_code AND apart.other = q.store_code)
SELECT member_id, (SELECT count(*) FROM bought b WHERE b.member_id = c.member_id) AS purchases,
       count(*) AS conflicting_purchases, min(paid_at) AS first_conflict_at, max(paid_at) AS last_conflict_at
FROM conflicting c GROUP BY member_id
