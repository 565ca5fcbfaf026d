WITH s AS (SELECT member_id, store_code, count(*) AS n FROM (SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE) AS p WHERE member_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY n DESC, store_code ASC) AS rn,
             sum(n) OVER (PARTITION BY member_id) AS total, count(*) OVER (PARTITION BY member_id) AS stores FROM s)
SELECT member_id, store_code AS home_store, stores, CAST(n AS DOUBLE) / total AS home_share FROM r WHERE rn = 1
