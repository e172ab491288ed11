-- Retail posts per language label and place country code.
WITH posts AS (
    SELECT row_number() OVER () AS rid, * FROM tweets WHERE text IS NOT NULL
), labels AS (
    SELECT p.rid, arg_min(r.label, r.priority) AS ecomsite
    FROM posts p JOIN keyword_rules r ON r.rule_set = 'retailer' AND contains(p.text, r.keyword)
    GROUP BY p.rid
), retail AS (
    SELECT p.*, l.ecomsite FROM posts p JOIN labels l USING (rid)
), langs AS (
    SELECT t.rid, t.place.country_code AS country, (
        SELECT arg_min(r.label, r.priority) FROM keyword_rules r
        WHERE r.rule_set = 'language' AND contains(t.lang, r.keyword)) AS language
    FROM retail t
)
SELECT language, country, count(*) AS posts FROM langs
WHERE language IS NOT NULL AND country IS NOT NULL GROUP BY language, country
