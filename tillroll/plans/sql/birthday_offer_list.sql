WITH child AS (
    SELECT member_id, birthday FROM (
        SELECT member_detail_id AS member_id, birthday, row_number() OVER (
                   PARTITION BY member_detail_id ORDER BY birthday_status = 2 DESC, create_time DESC NULLS LAST,
                   birthday DESC NULLS LAST, birthday_status DESC) AS nth
        FROM birthday_history WHERE person_type = 2 AND birthday_status <> 0) AS records
    WHERE nth = 1 AND birthday IS NOT NULL),
anniversaries AS (
    SELECT member_id, CAST(birthday + to_years(CAST(n AS INTEGER)) AS DATE) AS birthday_on, CAST(n AS INTEGER) AS new_age
    FROM child, range(1, 130) AS years(n)),
soon AS (SELECT * FROM anniversaries WHERE birthday_on >= DATE '2025-09-01' AND birthday_on < DATE '2025-10-01'),
bought AS (
    SELECT DISTINCT member_id, sku_id, year(date_id) AS year FROM order_detail
    WHERE is_rrp_sale = 1 AND is_effective AND member_id IS NOT NULL AND sku_id IS NOT NULL),
popular AS (
    SELECT b.year - year(c.birthday) AS new_age, b.sku_id, count(DISTINCT b.member_id) AS buyers
    FROM bought b JOIN child c USING (member_id) GROUP BY ALL),
labels AS (SELECT sku_id, regexp_extract(trim(age_mark, ' '), '^([0-9]+)( ([0-9]+)/([0-9]+))?', ['whole', 'part', 'over', 'under']) AS age FROM product_info),
ages AS (
    SELECT sku_id, max(TRY_CAST(age.whole AS DOUBLE) + CASE WHEN age.part = '' THEN 0
                       WHEN TRY_CAST(age.under AS DOUBLE) <> 0 THEN TRY_CAST(age.over AS DOUBLE) / TRY_CAST(age.under AS DOUBLE) END) AS min_age
    FROM labels GROUP BY sku_id),
ranked AS (
    SELECT s.member_id, s.birthday_on, s.new_age, p.sku_id, p.buyers,
           row_number() OVER (PARTITION BY s.member_id ORDER BY p.buyers DESC, p.sku_id) AS rank
    FROM soon s JOIN popular p USING (new_age) JOIN ages a USING (sku_id)
    WHERE (a.min_age IS NULL OR a.min_age <= s.new_age)
      AND NOT EXISTS (SELECT 1 FROM bought b WHERE b.member_id = s.member_id AND b.sku_id = p.sku_id)
      AND NOT EXISTS (SELECT 1 FROM assortment_status r WHERE r.sku_id = p.sku_id AND r.product_status = 'retired'))
SELECT member_id, birthday_on, new_age, CAST(rank AS INTEGER) AS rank, sku_id, buyers FROM ranked WHERE rank <= 3
