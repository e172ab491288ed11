-- Retail posts per retailer and category, unlabelled category included.
WITH posts AS (
    SELECT row_number() OVER () AS rid, * FROM tweets WHERE text IS NOT NULL
), labels AS (
    SELECT p.rid, arg_min(r.label, r.priority) AS ecomsite
    FROM posts p JOIN keyword_rules r ON r.rule_set = 'retailer' AND contains(p.text, r.keyword)
    GROUP BY p.rid
), retail AS (
    SELECT p.*, l.ecomsite FROM posts p JOIN labels l USING (rid)
), cats AS (
    SELECT t.rid, t.ecomsite, (
        SELECT arg_min(r.label, r.priority) FROM keyword_rules r
        WHERE r.rule_set = 'category' AND contains(t.text, r.keyword)) AS category
    FROM retail t
)
SELECT ecomsite, category, count(*) AS posts FROM cats GROUP BY ecomsite, category
