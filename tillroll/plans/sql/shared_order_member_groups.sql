WITH RECURSIVE e AS (SELECT DISTINCT order_id, member_id FROM order_detail
                     WHERE member_id IS NOT NULL AND order_id IS NOT NULL),
adj AS (SELECT DISTINCT a.member_id AS src, b.member_id AS dst FROM e a JOIN e b ON a.order_id = b.order_id),
reach(src, dst) AS (SELECT src, dst FROM adj
                    UNION
                    SELECT r.src, a.dst FROM reach r JOIN adj a ON a.src = r.dst),
g AS (SELECT src AS member_id, min(dst) AS group_id FROM reach GROUP BY src),
sz AS (SELECT group_id, count(*) AS members FROM g GROUP BY group_id)
SELECT g.member_id, g.group_id, sz.members FROM g JOIN sz ON sz.group_id = g.group_id WHERE sz.members >= 2
