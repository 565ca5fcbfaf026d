SELECT DISTINCT date_id, CASE
    WHEN date_id BETWEEN DATE '2021-12-26' AND DATE '2022-02-28' THEN 'CNY'
    WHEN date_id BETWEEN DATE '2022-12-26' AND DATE '2023-01-31' THEN 'CNY'
    WHEN date_id BETWEEN DATE '2023-12-26' AND DATE '2024-02-29' THEN 'CNY'
    WHEN date_id BETWEEN DATE '2022-05-05' AND DATE '2022-06-09' THEN 'CD'
    WHEN date_id BETWEEN DATE '2023-05-10' AND DATE '2023-06-07' THEN 'CD'
    WHEN date_id BETWEEN DATE '2024-05-10' AND DATE '2024-06-07' THEN 'CD'
    WHEN date_id BETWEEN DATE '2022-06-10' AND DATE '2022-08-31' THEN 'SUMMER'
    WHEN date_id BETWEEN DATE '2023-06-08' AND DATE '2023-08-31' THEN 'SUMMER'
    WHEN date_id BETWEEN DATE '2024-06-08' AND DATE '2024-08-31' THEN 'SUMMER'
    WHEN date_id BETWEEN DATE '2022-11-20' AND DATE '2022-12-25' THEN 'HOLIDAY'
    WHEN date_id BETWEEN DATE '2023-11-20' AND DATE '2023-12-25' THEN 'HOLIDAY'
    WHEN date_id BETWEEN DATE '2024-11-20' AND DATE '2024-12-25' THEN 'HOLIDAY'
    ELSE 'OTHERS' END AS campaign FROM order_detail
