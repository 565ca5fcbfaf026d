SELECT order_id, count(DISTINCT member_id) AS members, count(DISTINCT paid_at) AS paid_times, count(*) AS lines
FROM order_detail GROUP BY order_id HAVING count(DISTINCT member_id) >= 2 OR count(DISTINCT paid_at) >= 2
