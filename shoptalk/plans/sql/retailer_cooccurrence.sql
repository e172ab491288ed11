-- Posts mentioning both retailers of each pair of retailer labels.
WITH posts AS (
    SELECT row_number() OVER () AS rid, text FROM tweets WHERE text IS NOT NULL
), mentions AS (
    SELECT DISTINCT p.rid, r.label FROM posts p
    JOIN keyword_rules r ON r.rule_set = 'retailer' AND contains(p.text, r.keyword)
)
SELECT a.label AS label_a, b.label AS label_b, count(*) AS posts
FROM mentions a JOIN mentions b ON a.rid = b.rid AND a.label < b.label GROUP BY 1, 2
