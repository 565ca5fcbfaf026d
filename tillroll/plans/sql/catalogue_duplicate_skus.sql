SELECT sku_id, count(*) AS rows, count(DISTINCT age_mark) AS age_marks,
       count(DISTINCT rsp) AS prices, count(DISTINCT product_line) AS lines
FROM product_info GROUP BY sku_id HAVING count(*) >= 2
