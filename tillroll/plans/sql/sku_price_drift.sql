WITH l AS (SELECT o.sku_id, o.unit_rrp,
                  NOT EXISTS (SELECT 1 FROM product_info p WHERE p.sku_id = o.sku_id AND p.rsp = o.unit_rrp) AS drift
           FROM order_detail o
           WHERE o.is_rrp_sale = 1 AND o.sku_id IS NOT NULL AND o.unit_rrp IS NOT NULL
             AND EXISTS (SELECT 1 FROM product_info p WHERE p.sku_id = o.sku_id))
SELECT sku_id, count(*) AS lines, count(*) FILTER (WHERE drift) AS drift_lines,
       min(unit_rrp) FILTER (WHERE drift) AS min_unit_rrp, max(unit_rrp) FILTER (WHERE drift) AS max_unit_rrp
FROM l GROUP BY sku_id HAVING count(*) FILTER (WHERE drift) >= 1
