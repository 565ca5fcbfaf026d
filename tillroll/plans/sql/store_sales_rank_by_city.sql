WITH a AS (SELECT store_code, solar_year, CAST(sum(rrp_amount) AS DECIMAL(28,2)) AS amount FROM (SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE) AS p GROUP BY 1, 2),
c AS (SELECT DISTINCT store_code, city_cn FROM store_info WHERE city_cn IS NOT NULL)
SELECT c.city_cn, a.solar_year, a.store_code, a.amount,
       CAST(rank() OVER (PARTITION BY c.city_cn, a.solar_year ORDER BY a.amount DESC) AS INTEGER) AS sales_rank
FROM a JOIN c ON c.store_code = a.store_code
