SELECT CAST(n AS INTEGER) AS n_skus, count(*) AS orders
FROM (SELECT order_id, count(DISTINCT sku_id) AS n FROM (SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE) AS p GROUP BY order_id) AS o GROUP BY 1
