WITH adult AS (SELECT DISTINCT sku_id FROM product_info WHERE (CASE
    WHEN regexp_matches(trim(age_mark, ' '), '^[0-9]+ [0-9]+/[0-9]+') THEN
        CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+) ([0-9]+)/([0-9]+)', 1) AS DOUBLE)
        + CASE WHEN CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+) ([0-9]+)/([0-9]+)', 3) AS DOUBLE) <> 0
               THEN CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+) ([0-9]+)/([0-9]+)', 2) AS DOUBLE)
                    / CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+) ([0-9]+)/([0-9]+)', 3) AS DOUBLE) END
    WHEN regexp_matches(trim(age_mark, ' '), '^[0-9]') THEN
        CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+)', 1) AS DOUBLE)
    END) >= 13) SELECT sku_id FROM adult
