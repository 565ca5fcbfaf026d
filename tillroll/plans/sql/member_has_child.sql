WITH members AS (SELECT *, CASE WHEN regexp_matches(trim(member_detail_id, ' '), '^[0-9]+$') THEN TRY_CAST(trim(member_detail_id, ' ') AS BIGINT) END AS member_id FROM member_detail)
SELECT member_id,
       CASE WHEN has_kid = 1 OR EXISTS (SELECT 1 FROM birthday_history b
                                        WHERE b.member_detail_id = m.member_id AND b.person_type = 2)
            THEN 'has kid' ELSE 'no kid' END AS has_child
FROM members m WHERE member_id IS NOT NULL
