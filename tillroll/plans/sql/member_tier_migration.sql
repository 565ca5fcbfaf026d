WITH years AS (
    SELECT unnest(range(year(min(valid_from)), 2025)) AS y FROM member_tier_history),
days AS (
    SELECT y, 'start' AS side, make_date(y, 1, 1) AS d FROM years
    UNION ALL SELECT y, 'end', make_date(y, 12, 31) FROM years),
held AS (
    SELECT y, side, member_detail_id, CASE WHEN tier_code = 'VIP1' THEN 'VIP2' ELSE tier_code END AS tier
    FROM days JOIN member_tier_history ON d BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')
    QUALIFY row_number() OVER (PARTITION BY y, side, member_detail_id
        ORDER BY valid_from DESC, valid_to DESC NULLS FIRST, tier_code DESC NULLS LAST) = 1)
SELECT CAST(y AS INTEGER) AS year, start_tier, end_tier, count(*) AS members
FROM (SELECT y, member_detail_id, max(tier) FILTER (side = 'start') AS start_tier, max(tier) FILTER (side = 'end') AS end_tier
      FROM held GROUP BY ALL)
GROUP BY ALL
