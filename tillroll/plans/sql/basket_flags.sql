WITH k AS (SELECT DISTINCT order_id, sku_id, product_line FROM order_detail WHERE is_rrp_sale = 1 AND distributor_name IS NOT NULL AND distributor_name <> 'LBR'),
s AS (SELECT order_id, sku_id, product_line FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE)
SELECT k.order_id, k.sku_id, k.product_line,
  CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.order_id = k.order_id AND s.sku_id <> k.sku_id) THEN 'Y' ELSE 'N' END AS other_sku,
  CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.order_id = k.order_id AND s.product_line = k.product_line AND s.sku_id <> k.sku_id) THEN 'Y' ELSE 'N' END AS other_sku_same_line,
  CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.order_id = k.order_id AND s.product_line <> k.product_line) THEN 'Y' ELSE 'N' END AS other_line
FROM k
