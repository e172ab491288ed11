-- Exact distinct authors per retailer, rows, and the busiest author's share.
WITH posts AS (
    SELECT row_number() OVER () AS rid, * FROM tweets WHERE text IS NOT NULL
), labels AS (
    SELECT p.rid, arg_min(r.label, r.priority) AS ecomsite
    FROM posts p JOIN keyword_rules r ON r.rule_set = 'retailer' AND contains(p.text, r.keyword)
    GROUP BY p.rid
), retail AS (
    SELECT p.*, l.ecomsite FROM posts p JOIN labels l USING (rid)
), per AS (
    SELECT ecomsite, "user".id AS user_id, count(*) AS n FROM retail GROUP BY 1, 2
)
SELECT ecomsite, count(user_id) AS authors, CAST(sum(n) AS BIGINT) AS posts,
       max(CASE WHEN user_id IS NOT NULL THEN n END) / sum(n) AS top_author_share
FROM per GROUP BY ecomsite
