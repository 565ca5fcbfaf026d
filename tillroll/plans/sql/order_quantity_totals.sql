WITH totals AS (SELECT date_id, member_id, order_id, CAST(sum(sales_qty) AS BIGINT) AS total_qty
           FROM order_detail WHERE is_rrp_sale = 1 AND member_id IS NOT NULL GROUP BY 1, 2, 3) SELECT * FROM totals
