WITH child AS (
  SELECT member_id, birthday, birthday_status, kid_age, CASE WHEN kid_age BETWEEN 0 AND 2 THEN '0-2' WHEN kid_age BETWEEN 3 AND 5 THEN '3-5'
    WHEN kid_age BETWEEN 6 AND 8 THEN '6-8' WHEN kid_age BETWEEN 9 AND 12 THEN '9-12'
    WHEN kid_age BETWEEN 14 AND 17 THEN '13-17' WHEN kid_age >= 18 THEN '18+' ELSE 'unknown' END AS kid_age_band
  FROM (SELECT member_detail_id AS member_id, birthday, birthday_status,
               CAST(2025 - year(birthday) AS INTEGER) AS kid_age,
               row_number() OVER (PARTITION BY member_detail_id
                                  ORDER BY CASE WHEN birthday_status = 2 THEN 0 ELSE 1 END,
                                           create_time DESC NULLS LAST, birthday DESC NULLS LAST,
                                           birthday_status DESC) AS rn
        FROM birthday_history
        WHERE person_type = 2 AND birthday_status IS NOT NULL AND birthday_status <> 0) AS c
  WHERE rn = 1)
SELECT coalesce(c.kid_age_band, 'unknown') AS kid_age_band, p.product_line,
       CAST(sum(p.sales_qty) AS BIGINT) AS units, count(DISTINCT p.member_id) AS members
FROM (SELECT * FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE) AS p LEFT JOIN child c ON c.member_id = p.member_id
WHERE p.member_id IS NOT NULL GROUP BY 1, 2
