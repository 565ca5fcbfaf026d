WITH declared AS (
    SELECT *, TRY_CAST(trim(member_detail_id, ' ') AS BIGINT) AS member_id FROM member_detail
    WHERE regexp_matches(trim(member_detail_id, ' '), '^[0-9]+$')),
everyone AS (
    SELECT member_id FROM declared UNION SELECT member_id FROM order_detail
    UNION SELECT member_detail_id FROM birthday_history UNION SELECT member_detail_id FROM member_tier_history),
profile AS (
    SELECT member_id, min(register_time) AS registered,
           first(gender ORDER BY register_time DESC NULLS LAST, gender DESC) FILTER (gender IS NOT NULL) AS gender,
           first(birthday ORDER BY register_time DESC NULLS LAST, birthday DESC) FILTER (birthday IS NOT NULL) AS birthday,
           first(has_kid ORDER BY register_time DESC NULLS LAST, has_kid DESC) FILTER (has_kid IS NOT NULL) AS has_kid,
           first(tier_code ORDER BY register_time DESC NULLS LAST, tier_code DESC) FILTER (tier_code IS NOT NULL) AS tier_code
    FROM declared GROUP BY member_id),
recorded AS (
    SELECT member_detail_id AS member_id, first(birthday ORDER BY create_time DESC NULLS LAST, birthday DESC) AS birthday
    FROM birthday_history WHERE person_type = 1 AND birthday_status <> 0 AND birthday IS NOT NULL GROUP BY ALL),
held AS (
    SELECT member_detail_id AS member_id, first(tier_code ORDER BY valid_from DESC NULLS LAST, tier_code DESC) AS tier_code
    FROM member_tier_history WHERE tier_code IS NOT NULL GROUP BY ALL),
joined AS (SELECT member_id, min(join_date) AS join_date FROM order_detail GROUP BY member_id)
SELECT e.member_id, p.gender, coalesce(p.birthday, r.birthday) AS birthday, p.has_kid,
       coalesce(p.tier_code, h.tier_code) AS tier_code, coalesce(j.join_date, CAST(p.registered AS DATE)) AS join_date
FROM everyone e LEFT JOIN profile p USING (member_id) LEFT JOIN recorded r USING (member_id)
LEFT JOIN held h USING (member_id) LEFT JOIN joined j USING (member_id)
WHERE e.member_id IS NOT NULL
