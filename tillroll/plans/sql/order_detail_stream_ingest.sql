SELECT * FROM order_detail
