WITH bought AS (
    SELECT DISTINCT member_id, date_trunc('month', date_id)::DATE AS m FROM order_detail
    WHERE is_rrp_sale = 1 AND is_effective AND member_id IS NOT NULL),
months AS (
    SELECT unnest(generate_series(min(m)::TIMESTAMP, max(m)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month FROM bought),
active AS (
    SELECT DISTINCT month, member_id FROM months JOIN bought ON m <= month AND m > month - INTERVAL 12 MONTH),
first_month AS (SELECT member_id, min(m) AS m FROM bought GROUP BY member_id)
SELECT month,
       (SELECT count(*) FROM active a WHERE a.month = x.month) AS active_members,
       (SELECT count(*) FROM first_month f WHERE f.m = x.month) AS new_members,
       (SELECT count(*) FROM active a JOIN first_month f USING (member_id) WHERE a.month = x.month AND f.m < x.month
            AND NOT EXISTS (SELECT 1 FROM active b WHERE b.member_id = a.member_id AND b.month = x.month - INTERVAL 1 MONTH)) AS won_back,
       (SELECT count(*) FROM active a WHERE a.month = x.month - INTERVAL 1 MONTH
            AND NOT EXISTS (SELECT 1 FROM active b WHERE b.member_id = a.member_id AND b.month = x.month)) AS lapsed
FROM months x
