-- Retail posts per product category, at most ten.
WITH posts AS (
    SELECT row_number() OVER () AS rid, * FROM tweets WHERE text IS NOT NULL
), labels AS (
    SELECT p.rid, arg_min(r.label, r.priority) AS ecomsite
    FROM posts p JOIN keyword_rules r ON r.rule_set = 'retailer' AND contains(p.text, r.keyword)
    GROUP BY p.rid
), retail AS (
    SELECT p.*, l.ecomsite FROM posts p JOIN labels l USING (rid)
), cats AS (
    SELECT t.rid, arg_min(r.label, r.priority) AS category
    FROM retail t JOIN keyword_rules r ON r.rule_set = 'category' AND contains(t.text, r.keyword)
    GROUP BY t.rid
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, category ASC NULLS FIRST) AS INTEGER) AS rank,
       category, count(*) AS count
FROM cats GROUP BY category
ORDER BY rank LIMIT 10
