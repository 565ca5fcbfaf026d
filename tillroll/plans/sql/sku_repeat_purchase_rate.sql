WITH b AS (SELECT sku_id, member_id, count(DISTINCT order_id) AS n FROM (SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE) AS p
           WHERE member_id IS NOT NULL AND sku_id IS NOT NULL GROUP BY 1, 2)
SELECT sku_id, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM b GROUP BY sku_id
