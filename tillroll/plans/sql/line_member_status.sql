SELECT o.order_id, o.sku_id, o.member_id, o.date_id,
       CASE WHEN o.member_id IS NULL THEN 'non_member'
            WHEN o.join_date >= coalesce(p.on_street_date, p.launch_date) AND o.reg_channel LIKE '%CSTORE%' THEN 'new_member'
            ELSE 'existing_member' END AS new_since_launch,
       CASE WHEN o.member_id IS NULL THEN 'non_member'
            WHEN o.ytd_member_status = '门店纯新会员' THEN 'new_member'
            WHEN o.ytd_member_status = '门店存量会员' THEN 'existing_member' END AS new_this_year
FROM (SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND distributor_name IS NOT NULL AND distributor_name <> 'LBR') o LEFT JOIN product_info p ON p.sku_id = o.sku_id
