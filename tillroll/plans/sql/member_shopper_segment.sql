WITH adult AS (SELECT DISTINCT sku_id FROM product_info WHERE (CASE
    WHEN regexp_matches(trim(age_mark, ' '), '^[0-9]+ [0-9]+/[0-9]+') THEN
        CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+) ([0-9]+)/([0-9]+)', 1) AS DOUBLE)
        + CASE WHEN CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+) ([0-9]+)/([0-9]+)', 3) AS DOUBLE) <> 0
               THEN CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+) ([0-9]+)/([0-9]+)', 2) AS DOUBLE)
                    / CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+) ([0-9]+)/([0-9]+)', 3) AS DOUBLE) END
    WHEN regexp_matches(trim(age_mark, ' '), '^[0-9]') THEN
        CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+)', 1) AS DOUBLE)
    END) >= 13),
segment AS (
  SELECT member_id,
         CASE WHEN a = 0 AND k = 1 THEN 'only_kids' WHEN a = 1 AND k = 0 THEN 'only_adult'
              WHEN a = 1 AND k = 1 THEN 'both_kids_and_adult' END AS shopper_segment
  FROM (SELECT member_id,
               max(CASE WHEN sku_id IN (SELECT sku_id FROM adult) THEN 1 ELSE 0 END) AS a,
               max(CASE WHEN sku_id IN (SELECT sku_id FROM adult) THEN 0 ELSE 1 END) AS k
        FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE AND member_id IS NOT NULL GROUP BY member_id) AS f) SELECT member_id, shopper_segment FROM segment
