WITH ev AS (SELECT member_id, order_id, paid_at, min(date_id) AS purchase_date FROM order_detail
            WHERE is_rrp_sale = 1 AND is_effective IS TRUE AND member_id IS NOT NULL AND paid_at IS NOT NULL GROUP BY 1, 2, 3),
lab AS (SELECT CASE
    WHEN purchase_date BETWEEN DATE '2021-12-26' AND DATE '2022-02-28' THEN 'CNY'
    WHEN purchase_date BETWEEN DATE '2022-12-26' AND DATE '2023-01-31' THEN 'CNY'
    WHEN purchase_date BETWEEN DATE '2023-12-26' AND DATE '2024-02-29' THEN 'CNY'
    WHEN purchase_date BETWEEN DATE '2022-05-05' AND DATE '2022-06-09' THEN 'CD'
    WHEN purchase_date BETWEEN DATE '2023-05-10' AND DATE '2023-06-07' THEN 'CD'
    WHEN purchase_date BETWEEN DATE '2024-05-10' AND DATE '2024-06-07' THEN 'CD'
    WHEN purchase_date BETWEEN DATE '2022-06-10' AND DATE '2022-08-31' THEN 'SUMMER'
    WHEN purchase_date BETWEEN DATE '2023-06-08' AND DATE '2023-08-31' THEN 'SUMMER'
    WHEN purchase_date BETWEEN DATE '2024-06-08' AND DATE '2024-08-31' THEN 'SUMMER'
    WHEN purchase_date BETWEEN DATE '2022-11-20' AND DATE '2022-12-25' THEN 'HOLIDAY'
    WHEN purchase_date BETWEEN DATE '2023-11-20' AND DATE '2023-12-25' THEN 'HOLIDAY'
    WHEN purchase_date BETWEEN DATE '2024-11-20' AND DATE '2024-12-25' THEN 'HOLIDAY'
    ELSE 'OTHERS' END AS campaign,
               NOT EXISTS (SELECT 1 FROM ev e2 WHERE e2.member_id = ev.member_id AND e2.paid_at < ev.paid_at) AS initial
        FROM ev)
SELECT campaign, count(*) AS purchases, count(*) FILTER (WHERE initial) AS initial,
       count(*) FILTER (WHERE NOT initial) AS repurchases,
       CAST(count(*) FILTER (WHERE NOT initial) AS DOUBLE) / count(*) AS repurchase_share
FROM lab GROUP BY campaign
