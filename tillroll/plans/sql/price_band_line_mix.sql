SELECT c.product_line, CASE WHEN c.rsp > 0 AND c.rsp < 300 THEN 'LPP' WHEN c.rsp >= 300 AND c.rsp < 800 THEN 'MPP'
            WHEN c.rsp >= 800 THEN 'HPP' END AS price_band,
       CAST(sum(p.sales_qty) AS BIGINT) AS units, CAST(sum(p.rrp_amount) AS DECIMAL(28,2)) AS amount
FROM (SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE) AS p JOIN product_info c ON c.sku_id = p.sku_id GROUP BY 1, 2
