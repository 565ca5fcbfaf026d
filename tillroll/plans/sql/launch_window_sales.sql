WITH l AS (SELECT sku_id, min(coalesce(on_street_date, launch_date)) AS launch_day
           FROM product_info GROUP BY sku_id HAVING min(coalesce(on_street_date, launch_date)) IS NOT NULL),
w AS (SELECT l.sku_id, count(*) AS lines, CAST(sum(p.sales_qty) AS BIGINT) AS units,
             CAST(sum(p.rrp_amount) AS DECIMAL(28,2)) AS amount, count(DISTINCT p.member_id) AS members
      FROM l JOIN (SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE) AS p ON p.sku_id = l.sku_id
      WHERE p.date_id BETWEEN l.launch_day AND l.launch_day + INTERVAL 29 DAY GROUP BY l.sku_id)
SELECT l.sku_id, l.launch_day, coalesce(w.lines, 0) AS lines, coalesce(w.units, 0) AS units,
       coalesce(w.amount, CAST(0 AS DECIMAL(28,2))) AS amount, coalesce(w.members, 0) AS members
FROM l LEFT JOIN w ON w.sku_id = l.sku_id
