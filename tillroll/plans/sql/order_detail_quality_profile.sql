SELECT 'date_id' AS column_name, count(*) AS rows, count(*) - count(date_id) AS null_rows, count(DISTINCT date_id) AS distinct_values FROM order_detail
UNION ALL
SELECT 'solar_year' AS column_name, count(*) AS rows, count(*) - count(solar_year) AS null_rows, count(DISTINCT solar_year) AS distinct_values FROM order_detail
UNION ALL
SELECT 'solar_month' AS column_name, count(*) AS rows, count(*) - count(solar_month) AS null_rows, count(DISTINCT solar_month) AS distinct_values FROM order_detail
UNION ALL
SELECT 'fiscal_year' AS column_name, count(*) AS rows, count(*) - count(fiscal_year) AS null_rows, count(DISTINCT fiscal_year) AS distinct_values FROM order_detail
UNION ALL
SELECT 'fiscal_month' AS column_name, count(*) AS rows, count(*) - count(fiscal_month) AS null_rows, count(DISTINCT fiscal_month) AS distinct_values FROM order_detail
UNION ALL
SELECT 'fiscal_week' AS column_name, count(*) AS rows, count(*) - count(fiscal_week) AS null_rows, count(DISTINCT fiscal_week) AS distinct_values FROM order_detail
UNION ALL
SELECT 'distributor_name' AS column_name, count(*) AS rows, count(*) - count(distributor_name) AS null_rows, count(DISTINCT distributor_name) AS distinct_values FROM order_detail
UNION ALL
SELECT 'store_code' AS column_name, count(*) AS rows, count(*) - count(store_code) AS null_rows, count(DISTINCT store_code) AS distinct_values FROM order_detail
UNION ALL
SELECT 'store_name' AS column_name, count(*) AS rows, count(*) - count(store_name) AS null_rows, count(DISTINCT store_name) AS distinct_values FROM order_detail
UNION ALL
SELECT 'member_id' AS column_name, count(*) AS rows, count(*) - count(member_id) AS null_rows, count(DISTINCT member_id) AS distinct_values FROM order_detail
UNION ALL
SELECT 'order_id' AS column_name, count(*) AS rows, count(*) - count(order_id) AS null_rows, count(DISTINCT order_id) AS distinct_values FROM order_detail
UNION ALL
SELECT 'sku_id' AS column_name, count(*) AS rows, count(*) - count(sku_id) AS null_rows, count(DISTINCT sku_id) AS distinct_values FROM order_detail
UNION ALL
SELECT 'product_line' AS column_name, count(*) AS rows, count(*) - count(product_line) AS null_rows, count(DISTINCT product_line) AS distinct_values FROM order_detail
UNION ALL
SELECT 'sales_qty' AS column_name, count(*) AS rows, count(*) - count(sales_qty) AS null_rows, count(DISTINCT sales_qty) AS distinct_values FROM order_detail
UNION ALL
SELECT 'rrp_amount' AS column_name, count(*) AS rows, count(*) - count(rrp_amount) AS null_rows, count(DISTINCT rrp_amount) AS distinct_values FROM order_detail
UNION ALL
SELECT 'unit_rrp' AS column_name, count(*) AS rows, count(*) - count(unit_rrp) AS null_rows, count(DISTINCT unit_rrp) AS distinct_values FROM order_detail
UNION ALL
SELECT 'paid_at' AS column_name, count(*) AS rows, count(*) - count(paid_at) AS null_rows, count(DISTINCT paid_at) AS distinct_values FROM order_detail
UNION ALL
SELECT 'is_rrp_sale' AS column_name, count(*) AS rows, count(*) - count(is_rrp_sale) AS null_rows, count(DISTINCT is_rrp_sale) AS distinct_values FROM order_detail
UNION ALL
SELECT 'is_effective' AS column_name, count(*) AS rows, count(*) - count(is_effective) AS null_rows, count(DISTINCT is_effective) AS distinct_values FROM order_detail
UNION ALL
SELECT 'join_date' AS column_name, count(*) AS rows, count(*) - count(join_date) AS null_rows, count(DISTINCT join_date) AS distinct_values FROM order_detail
UNION ALL
SELECT 'reg_channel' AS column_name, count(*) AS rows, count(*) - count(reg_channel) AS null_rows, count(DISTINCT reg_channel) AS distinct_values FROM order_detail
UNION ALL
SELECT 'ytd_member_status' AS column_name, count(*) AS rows, count(*) - count(ytd_member_status) AS null_rows, count(DISTINCT ytd_member_status) AS distinct_values FROM order_detail
UNION ALL
SELECT 'load_time' AS column_name, count(*) AS rows, count(*) - count(load_time) AS null_rows, count(DISTINCT load_time) AS distinct_values FROM order_detail
UNION ALL
SELECT '*row*', (SELECT count(*) FROM order_detail), 0, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_detail) AS d)
