WITH y AS (SELECT product_line, solar_year, CAST(sum(rrp_amount) AS DECIMAL(28,2)) AS amount
           FROM (SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE) AS p GROUP BY 1, 2)
SELECT a.product_line, a.solar_year, a.amount, b.amount AS prior_amount,
       CASE WHEN b.amount <> 0 THEN CAST(a.amount AS DOUBLE) / CAST(b.amount AS DOUBLE) - 1 END AS growth
FROM y a LEFT JOIN y b ON b.product_line IS NOT DISTINCT FROM a.product_line AND b.solar_year = a.solar_year - 1
