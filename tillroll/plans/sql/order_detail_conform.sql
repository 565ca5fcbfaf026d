SELECT * FROM order_detail
WHERE coalesce(trim(order_id, ' ') <> '', false)
  AND coalesce(is_rrp_sale IN (0, 1), false)
  AND coalesce(solar_year = year(date_id) AND solar_month = month(date_id), false)
