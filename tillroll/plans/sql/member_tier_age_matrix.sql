WITH members AS (SELECT *, CASE WHEN regexp_matches(trim(member_detail_id, ' '), '^[0-9]+$') THEN TRY_CAST(trim(member_detail_id, ' ') AS BIGINT) END AS member_id FROM member_detail),
demo AS (SELECT member_id, CASE WHEN tier_code = 'VIP1' THEN 'VIP2' ELSE tier_code END AS tier,
                CAST(2025 - year(birthday) AS INTEGER) AS age FROM members WHERE member_id IS NOT NULL)
SELECT tier, CASE WHEN age IS NULL THEN 'age_unknown' WHEN age < 18 THEN '<18'
    WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 30 THEN '26-30'
    WHEN age BETWEEN 31 AND 35 THEN '31-35' WHEN age BETWEEN 36 AND 40 THEN '36-40'
    WHEN age BETWEEN 41 AND 45 THEN '41-45' WHEN age BETWEEN 46 AND 50 THEN '46-50'
    WHEN age BETWEEN 51 AND 55 THEN '51-55' WHEN age >= 56 THEN '56+' END AS age_band, count(DISTINCT member_id) AS members FROM demo GROUP BY 1, 2
