-- Retail posts per place country code, ten largest.
WITH posts AS (
    SELECT row_number() OVER () AS rid, * FROM tweets WHERE text IS NOT NULL
), labels AS (
    SELECT p.rid, arg_min(r.label, r.priority) AS ecomsite
    FROM posts p JOIN keyword_rules r ON r.rule_set = 'retailer' AND contains(p.text, r.keyword)
    GROUP BY p.rid
), retail AS (
    SELECT p.*, l.ecomsite FROM posts p JOIN labels l USING (rid)
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country ASC NULLS FIRST) AS INTEGER) AS rank,
       country, count(*) AS count
FROM (SELECT place.country_code AS country FROM retail) WHERE country IS NOT NULL GROUP BY country
ORDER BY rank LIMIT 10
