WITH members AS (SELECT *, CASE WHEN regexp_matches(trim(member_detail_id, ' '), '^[0-9]+$') THEN TRY_CAST(trim(member_detail_id, ' ') AS BIGINT) END AS member_id FROM member_detail)
SELECT member_id, count(*) AS rows, count(DISTINCT member_detail_id) AS spellings, count(DISTINCT tier_code) AS tiers
FROM members WHERE member_id IS NOT NULL GROUP BY member_id HAVING count(*) >= 2
