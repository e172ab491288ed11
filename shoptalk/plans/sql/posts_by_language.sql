-- Retail posts per relabelled language code, ten largest.
WITH posts AS (
    SELECT row_number() OVER () AS rid, * FROM tweets WHERE text IS NOT NULL
), labels AS (
    SELECT p.rid, arg_min(r.label, r.priority) AS ecomsite
    FROM posts p JOIN keyword_rules r ON r.rule_set = 'retailer' AND contains(p.text, r.keyword)
    GROUP BY p.rid
), retail AS (
    SELECT p.*, l.ecomsite FROM posts p JOIN labels l USING (rid)
), langs AS (
    SELECT t.rid, arg_min(r.label, r.priority) AS language
    FROM retail t JOIN keyword_rules r ON r.rule_set = 'language' AND contains(t.lang, r.keyword)
    GROUP BY t.rid
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, language ASC NULLS FIRST) AS INTEGER) AS rank,
       language, count(*) AS count
FROM langs GROUP BY language
ORDER BY rank LIMIT 10
