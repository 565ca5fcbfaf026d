WITH ev AS (SELECT DISTINCT member_id, order_id, paid_at FROM order_detail
            WHERE is_rrp_sale = 1 AND is_effective IS TRUE AND member_id IS NOT NULL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY member_id ORDER BY paid_at ASC NULLS LAST) AS INTEGER) AS order_rank,
             CAST(dense_rank() OVER (PARTITION BY member_id, year(paid_at) ORDER BY paid_at ASC NULLS LAST) AS INTEGER) AS order_rank_ytd
      FROM ev)
SELECT member_id, order_id, paid_at, order_rank, order_rank_ytd,
       CASE WHEN order_rank = 1 THEN 'lifetime_initial' ELSE 'lifetime_repurchase' END AS stage,
       CASE WHEN order_rank_ytd = 1 THEN 'ytd_initial' ELSE 'ytd_repurchase' END AS stage_ytd
FROM r
