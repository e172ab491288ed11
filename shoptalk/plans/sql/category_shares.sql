-- Each category's percentage of the category report, one decimal, half to even.
WITH posts AS (
    SELECT row_number() OVER () AS rid, * FROM tweets WHERE text IS NOT NULL
), labels AS (
    SELECT p.rid, arg_min(r.label, r.priority) AS ecomsite
    FROM posts p JOIN keyword_rules r ON r.rule_set = 'retailer' AND contains(p.text, r.keyword)
    GROUP BY p.rid
), retail AS (
    SELECT p.*, l.ecomsite FROM posts p JOIN labels l USING (rid)
), cats AS (
    SELECT t.rid, (
        SELECT arg_min(r.label, r.priority) FROM keyword_rules r
        WHERE r.rule_set = 'category' AND contains(t.text, r.keyword)) AS category
    FROM retail t
), report AS (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS rank, category, count(*) AS count
    FROM cats WHERE category IS NOT NULL GROUP BY category ORDER BY rank LIMIT 10
)
SELECT rank, category, count, round_even(100.0 * count / sum(count) OVER (), 1) AS pct FROM report ORDER BY rank
