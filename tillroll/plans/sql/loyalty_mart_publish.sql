-- A line stands in the table once per combination of its matching lookup rows.
WITH lines AS (
    SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND distributor_name <> 'LBR'),
profiles AS (
    SELECT TRY_CAST(trim(member_detail_id) AS BIGINT) AS k, count(*) AS n FROM member_detail
    WHERE regexp_full_match(trim(member_detail_id), '[0-9]+') GROUP BY 1),
catalogue AS (SELECT sku_id AS k, count(*) AS n FROM product_info GROUP BY 1),
assortment AS (SELECT sku_id AS k, count(*) AS n FROM assortment_status GROUP BY 1),
geography AS (
    SELECT store_code AS k, count(*) AS n FROM (
        SELECT DISTINCT s.store_code, s.city_cn, s.city_en, s.province_cn, s.province_en, t.city_type
        FROM store_info s LEFT JOIN city_types t ON s.city_cn = t.city_chn) g
    LEFT JOIN city_tiers c ON g.city_cn = c.city_chn GROUP BY 1),
totals AS (
    SELECT order_id, date_id, count(DISTINCT member_id) AS n FROM order_detail
    WHERE is_rrp_sale = 1 AND member_id IS NOT NULL GROUP BY 1, 2),
copies AS (
    SELECT l.solar_year, l.sales_qty, l.rrp_amount,
           coalesce(p.n, 1) * coalesce(c.n, 1) * coalesce(a.n, 1) * coalesce(g.n, 1) * coalesce(t.n, 1) AS n
    FROM lines l LEFT JOIN profiles p ON l.member_id = p.k LEFT JOIN catalogue c ON l.sku_id = c.k
    LEFT JOIN assortment a ON l.sku_id = a.k LEFT JOIN geography g ON l.store_code = g.k
    LEFT JOIN totals t ON l.order_id = t.order_id AND l.date_id = t.date_id)
SELECT solar_year, count(*) AS source_lines, CAST(sum(sales_qty) AS BIGINT) AS source_units,
       CAST(coalesce(sum(rrp_amount), 0) AS DECIMAL(28,2)) AS source_amount,
       CAST(sum(n) AS BIGINT) AS table_lines, CAST(sum(sales_qty * n) AS BIGINT) AS table_units,
       CAST(coalesce(sum(rrp_amount * n), 0) AS DECIMAL(28,2)) AS table_amount
FROM copies GROUP BY solar_year
