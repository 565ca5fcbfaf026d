SELECT o.order_id, o.sku_id, o.member_id, o.date_id, o.sales_qty, o.rrp_amount,
       CASE WHEN o.member_id IS NULL THEN 'non_member' ELSE (
           SELECT CASE WHEN h.tier_code = 'VIP1' THEN 'VIP2' ELSE h.tier_code END
           FROM member_tier_history h
           WHERE h.member_detail_id = o.member_id AND o.date_id BETWEEN h.valid_from AND coalesce(h.valid_to, DATE '9999-12-31')
           ORDER BY h.valid_from DESC, h.valid_to DESC NULLS FIRST, h.tier_code DESC NULLS LAST LIMIT 1) END AS tier_at_sale
FROM order_detail o
WHERE o.is_rrp_sale = 1 AND o.distributor_name <> 'LBR'
