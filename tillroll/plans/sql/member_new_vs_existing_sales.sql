SELECT solar_year,
       CASE WHEN member_id IS NULL THEN 'non_member' WHEN ytd_member_status = '门店纯新会员' THEN 'new_member'
            WHEN ytd_member_status = '门店存量会员' THEN 'existing_member' END AS status,
       count(*) AS lines, CAST(sum(rrp_amount) AS DECIMAL(28,2)) AS amount, count(DISTINCT member_id) AS members
FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE GROUP BY 1, 2
