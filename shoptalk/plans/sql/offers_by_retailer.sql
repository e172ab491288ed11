-- Retail posts containing any offer keyword, per retailer, ten largest.
WITH posts AS (
    SELECT row_number() OVER () AS rid, * FROM tweets WHERE text IS NOT NULL
), labels AS (
    SELECT p.rid, arg_min(r.label, r.priority) AS ecomsite
    FROM posts p JOIN keyword_rules r ON r.rule_set = 'retailer' AND contains(p.text, r.keyword)
    GROUP BY p.rid
), retail AS (
    SELECT p.*, l.ecomsite FROM posts p JOIN labels l USING (rid)
), offers AS (
    SELECT DISTINCT t.rid, t.ecomsite
    FROM retail t JOIN keyword_rules r ON r.rule_set = 'offer' AND contains(t.text, r.keyword)
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ecomsite ASC NULLS FIRST) AS INTEGER) AS rank,
       ecomsite, count(*) AS count
FROM offers GROUP BY ecomsite
ORDER BY rank LIMIT 10
