WITH ps AS (SELECT DISTINCT s.store_code, s.city_cn, s.city_en, s.province_cn, s.province_en,
                   t.city_type AS city_maturity
            FROM store_info s LEFT JOIN city_types t ON t.city_chn = s.city_cn)
SELECT ps.store_code, ps.city_cn, ps.province_cn, ct.city_tier, coalesce(ps.city_maturity, 'not specified') AS city_maturity
FROM ps LEFT JOIN city_tiers ct ON ct.city_chn = ps.city_cn
