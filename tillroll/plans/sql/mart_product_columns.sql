WITH adult AS (SELECT DISTINCT sku_id FROM product_info WHERE (CASE
    WHEN regexp_matches(trim(age_mark, ' '), '^[0-9]+ [0-9]+/[0-9]+') THEN
        CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+) ([0-9]+)/([0-9]+)', 1) AS DOUBLE)
        + CASE WHEN CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+) ([0-9]+)/([0-9]+)', 3) AS DOUBLE) <> 0
               THEN CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+) ([0-9]+)/([0-9]+)', 2) AS DOUBLE)
                    / CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+) ([0-9]+)/([0-9]+)', 3) AS DOUBLE) END
    WHEN regexp_matches(trim(age_mark, ' '), '^[0-9]') THEN
        CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+)', 1) AS DOUBLE)
    END) >= 13),
skus AS (SELECT DISTINCT sku_id FROM order_detail WHERE is_rrp_sale = 1 AND distributor_name IS NOT NULL AND distributor_name <> 'LBR')
SELECT s.sku_id, p.product_line AS catalog_line, coalesce(p.on_street_date, p.launch_date) AS launch_date,
       coalesce(a.product_status, 'NOT FOUND') AS product_status, p.rsp AS list_price,
       CASE WHEN p.rsp > 0 AND p.rsp < 300 THEN 'LPP' WHEN p.rsp >= 300 AND p.rsp < 800 THEN 'MPP'
            WHEN p.rsp >= 800 THEN 'HPP' END AS price_band,
       p.age_mark,
       CASE WHEN EXISTS (SELECT 1 FROM adult x WHERE x.sku_id = s.sku_id) THEN 'adult product' ELSE 'kids product' END AS audience
FROM skus s LEFT JOIN product_info p ON p.sku_id = s.sku_id LEFT JOIN assortment_status a ON a.sku_id = s.sku_id
