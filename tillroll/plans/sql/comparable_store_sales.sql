WITH sales AS (
    SELECT store_code, CAST(date_trunc('month', date_id) AS DATE) AS month, sum(coalesce(rrp_amount, 0)) AS amount
    FROM order_detail WHERE is_rrp_sale = 1 AND is_effective GROUP BY ALL),
pairs AS (
    SELECT now.month, now.amount, before.amount AS prior
    FROM sales now JOIN sales before
      ON before.store_code = now.store_code AND before.month = now.month - INTERVAL 1 YEAR
    WHERE (SELECT min(open_date) FROM store_info s WHERE s.store_code = now.store_code) <= before.month)
SELECT month, count(*) AS stores, CAST(sum(amount) AS DECIMAL(28, 2)) AS amount, CAST(sum(prior) AS DECIMAL(28, 2)) AS prior_amount,
       CASE WHEN sum(prior) <> 0 THEN CAST(sum(amount) AS DOUBLE) / CAST(sum(prior) AS DOUBLE) - 1 END AS growth
FROM pairs GROUP BY month
