WITH b AS (SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE AND member_id IS NOT NULL AND paid_at IS NOT NULL),
f AS (SELECT member_id, min(paid_at) AS first_paid FROM b GROUP BY member_id),
a AS (SELECT DISTINCT b.member_id, b.store_code, CAST(year(f.first_paid) AS INTEGER) AS first_year
      FROM b JOIN f ON f.member_id = b.member_id AND b.paid_at = f.first_paid)
SELECT store_code, first_year, count(*) AS new_members FROM a GROUP BY 1, 2
