WITH d AS (SELECT store_code, date_id, CAST(sum(rrp_amount) AS DECIMAL(28,2)) AS day_amount FROM (SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE) AS p GROUP BY 1, 2)
SELECT store_code, date_id, day_amount,
       CAST(sum(day_amount) OVER (PARTITION BY store_code ORDER BY date_id
                                  RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS rolling_amount
FROM d
