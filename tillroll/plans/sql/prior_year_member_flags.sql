WITH adult AS (SELECT DISTINCT sku_id FROM product_info WHERE (CASE
    WHEN regexp_matches(trim(age_mark, ' '), '^[0-9]+ [0-9]+/[0-9]+') THEN
        CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+) ([0-9]+)/([0-9]+)', 1) AS DOUBLE)
        + CASE WHEN CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+) ([0-9]+)/([0-9]+)', 3) AS DOUBLE) <> 0
               THEN CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+) ([0-9]+)/([0-9]+)', 2) AS DOUBLE)
                    / CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+) ([0-9]+)/([0-9]+)', 3) AS DOUBLE) END
    WHEN regexp_matches(trim(age_mark, ' '), '^[0-9]') THEN
        CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+)', 1) AS DOUBLE)
    END) >= 13),
k AS (SELECT DISTINCT member_id, CAST(year(date_id) AS INTEGER) AS sale_year
      FROM order_detail WHERE is_rrp_sale = 1 AND distributor_name IS NOT NULL AND distributor_name <> 'LBR' AND member_id IS NOT NULL)
SELECT k.member_id, k.sale_year,
  CASE WHEN EXISTS (SELECT 1 FROM order_detail o WHERE o.member_id = k.member_id AND year(o.date_id) = k.sale_year - 1 AND o.is_rrp_sale = 1 AND o.is_effective IS TRUE AND o.sku_id IN (SELECT sku_id FROM adult)) THEN 'Y' ELSE 'N' END AS adult_last_year,
  CASE WHEN EXISTS (SELECT 1 FROM order_detail o WHERE o.member_id = k.member_id AND year(o.date_id) = k.sale_year - 1 AND o.is_rrp_sale = 1 AND o.is_effective IS TRUE AND o.sku_id NOT IN (SELECT sku_id FROM adult)) THEN 'Y' ELSE 'N' END AS kids_last_year,
  CASE WHEN EXISTS (SELECT 1 FROM order_detail o WHERE o.member_id = k.member_id AND year(o.date_id) = k.sale_year - 1 AND o.is_rrp_sale = 1 AND o.is_effective IS TRUE AND o.product_line IN ('METRO', 'WILDHEART', 'BLOOMVILLE', 'TINYTOTS', 'PIXELFORT', 'CORAL COVE')) THEN 'Y' ELSE 'N' END AS core_last_year
FROM k
