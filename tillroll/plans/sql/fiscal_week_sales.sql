WITH w AS (SELECT fiscal_year, fiscal_week, CAST(sum(rrp_amount) AS DECIMAL(28,2)) AS amount,
                  CAST(sum(sales_qty) AS BIGINT) AS units, count(DISTINCT order_id) AS orders
           FROM (SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE) AS p GROUP BY 1, 2)
SELECT *, CAST(sum(amount) OVER (PARTITION BY fiscal_year ORDER BY fiscal_week) AS DECIMAL(28,2)) AS ytd_amount FROM w
