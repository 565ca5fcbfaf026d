SELECT 'product_info' AS table_name, CAST(sku_id AS VARCHAR) AS key_value, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM product_info d WHERE d.sku_id IS NOT DISTINCT FROM g.sku_id) AS x) AS distinct_rows
FROM product_info g GROUP BY sku_id HAVING count(*) >= 2
UNION ALL
SELECT 'store_info' AS table_name, CAST(store_code AS VARCHAR) AS key_value, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM store_info d WHERE d.store_code IS NOT DISTINCT FROM g.store_code) AS x) AS distinct_rows
FROM store_info g GROUP BY store_code HAVING count(*) >= 2
UNION ALL
SELECT 'city_types' AS table_name, CAST(city_chn AS VARCHAR) AS key_value, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM city_types d WHERE d.city_chn IS NOT DISTINCT FROM g.city_chn) AS x) AS distinct_rows
FROM city_types g GROUP BY city_chn HAVING count(*) >= 2
UNION ALL
SELECT 'city_tiers' AS table_name, CAST(city_chn AS VARCHAR) AS key_value, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM city_tiers d WHERE d.city_chn IS NOT DISTINCT FROM g.city_chn) AS x) AS distinct_rows
FROM city_tiers g GROUP BY city_chn HAVING count(*) >= 2
UNION ALL
SELECT 'assortment_status' AS table_name, CAST(sku_id AS VARCHAR) AS key_value, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM assortment_status d WHERE d.sku_id IS NOT DISTINCT FROM g.sku_id) AS x) AS distinct_rows
FROM assortment_status g GROUP BY sku_id HAVING count(*) >= 2
