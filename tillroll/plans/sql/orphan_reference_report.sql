WITH members AS (SELECT CASE WHEN regexp_matches(trim(member_detail_id, ' '), '^[0-9]+$') THEN TRY_CAST(trim(member_detail_id, ' ') AS BIGINT) END AS member_id FROM member_detail)
SELECT 'sku' AS "check", count(*) AS lines, count(DISTINCT sku_id) AS keys FROM order_detail o
WHERE sku_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_info p WHERE p.sku_id = o.sku_id)
UNION ALL
SELECT 'store', count(*), count(DISTINCT store_code) FROM order_detail o
WHERE NOT EXISTS (SELECT 1 FROM store_info s WHERE s.store_code = o.store_code)
UNION ALL
SELECT 'member', count(*), count(DISTINCT member_id) FROM order_detail o
WHERE member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = o.member_id)
