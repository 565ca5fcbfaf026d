WITH k AS (SELECT DISTINCT member_id, CAST(year(date_id) AS INTEGER) AS sale_year, product_line
           FROM order_detail WHERE is_rrp_sale = 1 AND distributor_name IS NOT NULL AND distributor_name <> 'LBR' AND member_id IS NOT NULL)
SELECT k.member_id, k.sale_year, k.product_line,
  CASE WHEN EXISTS (SELECT 1 FROM order_detail o WHERE o.member_id = k.member_id AND o.product_line = k.product_line AND year(o.date_id) = k.sale_year - 1 AND o.is_rrp_sale = 1 AND o.is_effective IS TRUE) THEN 'Y' ELSE 'N' END AS same_line_last_year
FROM k
