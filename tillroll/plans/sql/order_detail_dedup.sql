SELECT DISTINCT * FROM order_detail
