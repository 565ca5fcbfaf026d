WITH seen AS (SELECT DISTINCT store_code, date_id FROM order_detail),
last_day AS (SELECT max(date_id) AS d FROM order_detail),
silent AS (
    SELECT store_code, day::DATE AS day
    FROM (SELECT store_code, unnest(generate_series(min(date_id)::TIMESTAMP, (SELECT d FROM last_day)::TIMESTAMP, INTERVAL 1 DAY)) AS day
          FROM seen GROUP BY store_code) AS days
    WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.store_code = days.store_code AND s.date_id = days.day::DATE)),
runs AS (
    SELECT store_code, day, day - CAST(row_number() OVER (PARTITION BY store_code ORDER BY day) AS INTEGER) AS run FROM silent)
SELECT store_code, min(day) AS silent_from, max(day) AS silent_to, CAST(count(*) AS INTEGER) AS days,
       max(day) = (SELECT d FROM last_day) AS ongoing
FROM runs GROUP BY store_code, run
