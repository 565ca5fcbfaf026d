WITH sold AS (
    SELECT store_code, sku_id, sum(sales_qty) AS units FROM order_detail
    WHERE is_rrp_sale = 1 AND is_effective AND sku_id IS NOT NULL AND date_id BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
    GROUP BY store_code, sku_id HAVING max(sales_qty) > 0),
tiers AS (
    SELECT DISTINCT s.store_code, t.city_tier FROM store_info s JOIN city_tiers t ON t.city_chn = s.city_cn
    WHERE t.city_tier IS NOT NULL AND s.store_code IN (SELECT store_code FROM sold)),
peers AS (
    SELECT DISTINCT a.store_code, b.store_code AS peer FROM tiers a JOIN tiers b USING (city_tier)
    WHERE a.store_code <> b.store_code),
counted AS (SELECT store_code, count(*) AS peers FROM peers GROUP BY store_code)
SELECT p.store_code, s.sku_id, any_value(c.peers) AS peers, count(*) AS selling_peers, CAST(sum(s.units) AS BIGINT) AS peer_units
FROM peers p JOIN sold s ON s.store_code = p.peer JOIN counted c ON c.store_code = p.store_code
WHERE NOT EXISTS (SELECT 1 FROM sold own WHERE own.store_code = p.store_code AND own.sku_id = s.sku_id)
  AND NOT EXISTS (SELECT 1 FROM assortment_status r WHERE r.sku_id = s.sku_id AND r.product_status = 'retired')
GROUP BY p.store_code, s.sku_id HAVING 2 * count(*) >= any_value(c.peers)
