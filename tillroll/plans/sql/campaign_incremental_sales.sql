WITH periods(campaign, starts_on, ends_on) AS (VALUES
    ('CNY', DATE '2021-12-26', DATE '2022-02-28'), ('CNY', DATE '2022-12-26', DATE '2023-01-31'), ('CNY', DATE '2023-12-26', DATE '2024-02-29'),
    ('CD', DATE '2022-05-05', DATE '2022-06-09'), ('CD', DATE '2023-05-10', DATE '2023-06-07'), ('CD', DATE '2024-05-10', DATE '2024-06-07'),
    ('SUMMER', DATE '2022-06-10', DATE '2022-08-31'), ('SUMMER', DATE '2023-06-08', DATE '2023-08-31'), ('SUMMER', DATE '2024-06-08', DATE '2024-08-31'),
    ('HOLIDAY', DATE '2022-11-20', DATE '2022-12-25'), ('HOLIDAY', DATE '2023-11-20', DATE '2023-12-25'), ('HOLIDAY', DATE '2024-11-20', DATE '2024-12-25')),
covered AS (
    SELECT * FROM periods
    WHERE starts_on - 90 >= (SELECT min(date_id) FROM order_detail) AND ends_on <= (SELECT max(date_id) FROM order_detail)),
ordinary AS (
    SELECT c.campaign, c.starts_on, c.starts_on - CAST(n AS INTEGER) AS day FROM covered c, range(1, 91) AS back(n)
    WHERE NOT EXISTS (SELECT 1 FROM periods p WHERE c.starts_on - CAST(n AS INTEGER) BETWEEN p.starts_on AND p.ends_on)),
during AS (
    SELECT campaign, starts_on, CAST(unnest(generate_series(starts_on, ends_on, INTERVAL 1 DAY)) AS DATE) AS day FROM covered),
sales AS (
    SELECT date_id AS day, product_line, sum(coalesce(rrp_amount, 0)) AS amount FROM order_detail
    WHERE is_rrp_sale = 1 AND is_effective GROUP BY ALL),
sold AS (SELECT DISTINCT d.campaign, d.starts_on, s.product_line
         FROM (SELECT * FROM during UNION ALL SELECT * FROM ordinary) d JOIN sales s USING (day)),
means AS (
    SELECT l.campaign, l.starts_on, l.product_line, dayofweek(o.day) AS weekday, sum(coalesce(s.amount, 0))::DOUBLE / count(*) AS mean
    FROM sold l JOIN ordinary o USING (campaign, starts_on)
    LEFT JOIN sales s ON s.day = o.day AND s.product_line IS NOT DISTINCT FROM l.product_line GROUP BY ALL),
totals AS (
    SELECT l.campaign, l.starts_on, l.product_line, CAST(sum(coalesce(s.amount, 0)) AS DECIMAL(28, 2)) AS amount, sum(m.mean) AS expected_amount
    FROM sold l JOIN during d USING (campaign, starts_on)
    LEFT JOIN sales s ON s.day = d.day AND s.product_line IS NOT DISTINCT FROM l.product_line
    LEFT JOIN means m ON m.campaign = l.campaign AND m.starts_on = l.starts_on AND m.weekday = dayofweek(d.day)
                     AND m.product_line IS NOT DISTINCT FROM l.product_line
    GROUP BY ALL)
SELECT *, CAST(amount AS DOUBLE) - expected_amount AS incremental_amount FROM totals
