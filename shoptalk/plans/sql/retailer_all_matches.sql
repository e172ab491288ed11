-- Posts mentioning each retailer label, and posts where it is the first match.
WITH posts AS (
    SELECT row_number() OVER () AS rid, * FROM tweets WHERE text IS NOT NULL
), labels AS (
    SELECT p.rid, arg_min(r.label, r.priority) AS ecomsite
    FROM posts p JOIN keyword_rules r ON r.rule_set = 'retailer' AND contains(p.text, r.keyword)
    GROUP BY p.rid
), retail AS (
    SELECT p.*, l.ecomsite FROM posts p JOIN labels l USING (rid)
), mentions AS (
    SELECT DISTINCT p.rid, r.label FROM posts p
    JOIN keyword_rules r ON r.rule_set = 'retailer' AND contains(p.text, r.keyword)
)
SELECT m.label AS ecomsite, count(*) AS posts, count(*) FILTER (WHERE l.ecomsite = m.label) AS first_match
FROM mentions m JOIN labels l USING (rid) GROUP BY m.label
