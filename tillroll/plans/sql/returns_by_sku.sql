SELECT sku_id, returned_units, sold_units,
       CASE WHEN sold_units <> 0 THEN CAST(returned_units AS DOUBLE) / sold_units END AS return_rate
FROM (SELECT sku_id, CAST(sum(CASE WHEN sales_qty < 0 THEN -sales_qty ELSE 0 END) AS BIGINT) AS returned_units,
             CAST(sum(CASE WHEN sales_qty > 0 THEN sales_qty ELSE 0 END) AS BIGINT) AS sold_units,
             max(CASE WHEN sales_qty < 0 THEN 1 ELSE 0 END) AS has_return
      FROM order_detail WHERE is_rrp_sale = 1 AND sku_id IS NOT NULL GROUP BY sku_id) AS r
WHERE has_return = 1
