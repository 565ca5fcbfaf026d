WITH m AS (SELECT DISTINCT member_id, CAST(date_trunc('month', date_id) AS DATE) AS month
           FROM (SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE) AS p WHERE member_id IS NOT NULL),
c AS (SELECT member_id, min(month) AS cohort_month FROM m GROUP BY member_id),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(m.month) - year(c.cohort_month)) * 12 + month(m.month) - month(c.cohort_month) AS INTEGER) AS months_since,
       count(DISTINCT m.member_id) AS active_members, any_value(sz.cohort_size) AS cohort_size
FROM m JOIN c ON c.member_id = m.member_id JOIN sz ON sz.cohort_month = c.cohort_month
GROUP BY 1, 2
