WITH b AS (SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE AND member_id IS NOT NULL AND paid_at IS NOT NULL),
f AS (SELECT member_id, min(paid_at) AS first_paid_at FROM b GROUP BY member_id)
SELECT f.member_id, f.first_paid_at, min(b.order_id) AS first_order_id, min(b.store_code) AS first_store
FROM f JOIN b ON b.member_id = f.member_id AND b.paid_at = f.first_paid_at GROUP BY 1, 2
