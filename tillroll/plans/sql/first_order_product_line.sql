WITH b AS (SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE AND member_id IS NOT NULL),
f AS (SELECT member_id, min(date_id) AS first_date FROM b GROUP BY member_id),
u AS (SELECT b.member_id, b.product_line, sum(b.sales_qty) AS units
      FROM b JOIN f ON f.member_id = b.member_id AND b.date_id = f.first_date
      WHERE b.product_line IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY units DESC, product_line ASC) AS rn FROM u)
SELECT f.member_id, f.first_date, r.product_line AS first_line
FROM f LEFT JOIN r ON r.member_id = f.member_id AND r.rn = 1
