WITH st AS (SELECT s.store_code, min(t.city_tier) AS city_tier
            FROM store_info s JOIN city_tiers t ON t.city_chn = s.city_cn GROUP BY s.store_code)
SELECT st.city_tier, p.solar_year, count(*) AS lines, CAST(sum(p.sales_qty) AS BIGINT) AS units,
       CAST(sum(p.rrp_amount) AS DECIMAL(28,2)) AS amount, count(DISTINCT p.member_id) AS members
FROM (SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE) AS p LEFT JOIN st ON st.store_code = p.store_code GROUP BY 1, 2
