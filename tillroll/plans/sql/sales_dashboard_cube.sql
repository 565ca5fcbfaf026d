WITH rows AS (
    SELECT solar_year, CASE
            WHEN date_id BETWEEN '2021-12-26' AND '2022-02-28' OR date_id BETWEEN '2022-12-26' AND '2023-01-31'
              OR date_id BETWEEN '2023-12-26' AND '2024-02-29' THEN 'CNY'
            WHEN date_id BETWEEN '2022-05-05' AND '2022-06-09' OR date_id BETWEEN '2023-05-10' AND '2023-06-07'
              OR date_id BETWEEN '2024-05-10' AND '2024-06-07' THEN 'CD'
            WHEN date_id BETWEEN '2022-06-10' AND '2022-08-31' OR date_id BETWEEN '2023-06-08' AND '2023-08-31'
              OR date_id BETWEEN '2024-06-08' AND '2024-08-31' THEN 'SUMMER'
            WHEN year(date_id) BETWEEN 2022 AND 2024 AND strftime(date_id, '%m-%d') BETWEEN '11-20' AND '12-25' THEN 'HOLIDAY'
            ELSE 'OTHERS' END AS campaign,
        distributor_name, product_line, member_id, order_id, sales_qty, rrp_amount
    FROM order_detail WHERE is_rrp_sale = 1 AND is_effective AND distributor_name <> 'LBR')
SELECT concat_ws(',', CASE WHEN grouping(solar_year) = 0 THEN 'solar_year' END, CASE WHEN grouping(campaign) = 0 THEN 'campaign' END,
                 CASE WHEN grouping(distributor_name) = 0 THEN 'distributor_name' END,
                 CASE WHEN grouping(product_line) = 0 THEN 'product_line' END) AS grouped_by,
       solar_year, campaign, distributor_name, product_line,
       count(DISTINCT member_id) AS members, count(DISTINCT order_id) AS orders,
       coalesce(sum(sales_qty), 0) AS units, CAST(coalesce(sum(rrp_amount), 0) AS DECIMAL(28,2)) AS amount
FROM rows GROUP BY CUBE (solar_year, campaign, distributor_name, product_line)
