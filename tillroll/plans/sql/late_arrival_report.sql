SELECT solar_year, solar_month, count(*) AS lines,
       count(*) FILTER (WHERE CAST(load_time AS DATE) - date_id >= 2) AS late_lines,
       CAST(max(CAST(load_time AS DATE) - date_id) AS INTEGER) AS max_lag_days
FROM order_detail GROUP BY 1, 2
