WITH adult AS (SELECT DISTINCT sku_id FROM product_info WHERE (CASE
    WHEN regexp_matches(trim(age_mark, ' '), '^[0-9]+ [0-9]+/[0-9]+') THEN
        CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+) ([0-9]+)/([0-9]+)', 1) AS DOUBLE)
        + CASE WHEN CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+) ([0-9]+)/([0-9]+)', 3) AS DOUBLE) <> 0
               THEN CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+) ([0-9]+)/([0-9]+)', 2) AS DOUBLE)
                    / CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+) ([0-9]+)/([0-9]+)', 3) AS DOUBLE) END
    WHEN regexp_matches(trim(age_mark, ' '), '^[0-9]') THEN
        CAST(regexp_extract(trim(age_mark, ' '), '^([0-9]+)', 1) AS DOUBLE)
    END) >= 13),
segment AS (
  SELECT member_id,
         CASE WHEN a = 0 AND k = 1 THEN 'only_kids' WHEN a = 1 AND k = 0 THEN 'only_adult'
              WHEN a = 1 AND k = 1 THEN 'both_kids_and_adult' END AS shopper_segment
  FROM (SELECT member_id,
               max(CASE WHEN sku_id IN (SELECT sku_id FROM adult) THEN 1 ELSE 0 END) AS a,
               max(CASE WHEN sku_id IN (SELECT sku_id FROM adult) THEN 0 ELSE 1 END) AS k
        FROM order_detail WHERE is_rrp_sale = 1 AND is_effective IS TRUE AND member_id IS NOT NULL GROUP BY member_id) AS f),
members AS (SELECT *, CASE WHEN regexp_matches(trim(member_detail_id, ' '), '^[0-9]+$') THEN TRY_CAST(trim(member_detail_id, ' ') AS BIGINT) END AS member_id FROM member_detail),
demo AS (SELECT m.*, CAST(2025 - year(birthday) AS INTEGER) AS age FROM members m WHERE member_id IS NOT NULL),
profile AS (
  SELECT d.member_id,
         CASE WHEN gender = 1 THEN 'male' WHEN gender = 2 THEN 'female' WHEN gender = 0 THEN 'gender_unknown' END AS gender,
         age, CASE WHEN age IS NULL THEN 'age_unknown' WHEN age < 18 THEN '<18'
    WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 30 THEN '26-30'
    WHEN age BETWEEN 31 AND 35 THEN '31-35' WHEN age BETWEEN 36 AND 40 THEN '36-40'
    WHEN age BETWEEN 41 AND 45 THEN '41-45' WHEN age BETWEEN 46 AND 50 THEN '46-50'
    WHEN age BETWEEN 51 AND 55 THEN '51-55' WHEN age >= 56 THEN '56+' END AS age_band,
         CASE WHEN has_kid = 1 OR EXISTS (SELECT 1 FROM birthday_history b
                                          WHERE b.member_detail_id = d.member_id AND b.person_type = 2)
              THEN 'has kid' ELSE 'no kid' END AS has_child,
         s.shopper_segment,
         CASE WHEN tier_code = 'VIP1' THEN 'VIP2' ELSE tier_code END AS tier,
         CASE WHEN beneficiary_birthday IS NOT NULL THEN 'Y' ELSE 'N' END AS birthday_on_file
  FROM demo d LEFT JOIN segment s ON s.member_id = d.member_id), child AS (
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
  WHERE rn = 1),
buyers AS (SELECT DISTINCT member_id FROM order_detail WHERE is_rrp_sale = 1 AND distributor_name IS NOT NULL AND distributor_name <> 'LBR')
SELECT b.member_id,
       CASE WHEN b.member_id IS NULL THEN 'non_member' ELSE p.gender END AS gender,
       CASE WHEN b.member_id IS NULL THEN 'non_member' ELSE CAST(p.age AS VARCHAR) END AS age,
       CASE WHEN b.member_id IS NULL THEN 'non_member' ELSE p.has_child END AS has_child,
       coalesce(c.kid_age_band, 'unknown') AS kid_age_band,
       CASE WHEN b.member_id IS NULL THEN 'non_member' ELSE p.shopper_segment END AS shopper_segment,
       coalesce(p.age_band, 'age_unknown') AS age_band,
       coalesce(p.birthday_on_file, 'N') AS birthday_on_file,
       CASE WHEN b.member_id IS NULL THEN 'non_member' ELSE p.tier END AS tier
FROM buyers b LEFT JOIN profile p ON p.member_id = b.member_id LEFT JOIN child c ON c.member_id = b.member_id
