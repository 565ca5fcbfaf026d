WITH totals AS (SELECT date_id, member_id, order_id, CAST(sum(sales_qty) AS BIGINT) AS total_qty
           FROM order_detail WHERE is_rrp_sale = 1 AND member_id IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT DISTINCT order_id, date_id FROM order_detail WHERE is_rrp_sale = 1 AND distributor_name IS NOT NULL AND distributor_name <> 'LBR')
SELECT k.order_id, k.date_id, CASE WHEN t.total_qty >= 2 THEN 'Y' ELSE 'N' END AS multi_unit
FROM k LEFT JOIN totals t ON t.order_id = k.order_id AND t.date_id = k.date_id
