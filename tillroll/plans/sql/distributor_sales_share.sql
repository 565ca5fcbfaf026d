WITH a AS (SELECT solar_year, distributor_name, CAST(sum(rrp_amount) AS DECIMAL(28,2)) AS amount FROM (SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE) AS p GROUP BY 1, 2)
SELECT solar_year, distributor_name, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY solar_year) <> 0
            THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY solar_year) AS DOUBLE) END AS share
FROM a
