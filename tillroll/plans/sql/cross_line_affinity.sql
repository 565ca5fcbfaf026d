WITH ol AS (SELECT DISTINCT order_id, product_line FROM (SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE) AS p WHERE product_line IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM ol),
per AS (SELECT product_line, count(*) AS c FROM ol GROUP BY product_line),
pairs AS (SELECT a.product_line AS line_a, b.product_line AS line_b, count(*) AS orders_both
          FROM ol a JOIN ol b ON a.order_id = b.order_id AND a.product_line < b.product_line GROUP BY 1, 2)
SELECT line_a, line_b, orders_both, pa.c AS orders_a, pb.c AS orders_b,
       CAST(orders_both AS DOUBLE) * n.n / (pa.c * pb.c) AS lift
FROM pairs JOIN per pa ON pa.product_line = line_a JOIN per pb ON pb.product_line = line_b, n
