SELECT member_id, gender, birthday, beneficiary_birthday, has_kid, tier_code, beneficiary_type, register_time
FROM (SELECT *, CASE WHEN regexp_matches(trim(member_detail_id, ' '), '^[0-9]+$') THEN TRY_CAST(trim(member_detail_id, ' ') AS BIGINT) END AS member_id FROM member_detail) AS m WHERE member_id IS NOT NULL
