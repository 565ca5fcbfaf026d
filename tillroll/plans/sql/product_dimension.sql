SELECT sku_id, sku_name_cn, product_line, coalesce(on_street_date, launch_date) AS launch_date,
       rsp AS list_price, CASE WHEN rsp > 0 AND rsp < 300 THEN 'LPP' WHEN rsp >= 300 AND rsp < 800 THEN 'MPP' WHEN rsp >= 800 THEN 'HPP' END AS price_band, age_mark FROM product_info
