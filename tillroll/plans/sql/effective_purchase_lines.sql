SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE
