-- Retail posts per HH:mm cut from the post time text, all days folded.
WITH posts AS (
    SELECT row_number() OVER () AS rid, * FROM tweets WHERE text IS NOT NULL
), labels AS (
    SELECT p.rid, arg_min(r.label, r.priority) AS ecomsite
    FROM posts p JOIN keyword_rules r ON r.rule_set = 'retailer' AND contains(p.text, r.keyword)
    GROUP BY p.rid
), retail AS (
    SELECT p.*, l.ecomsite FROM posts p JOIN labels l USING (rid)
)
SELECT CAST(row_number() OVER (ORDER BY time_in_hour ASC NULLS FIRST) AS INTEGER) AS position,
       time_in_hour, count(*) AS count
FROM (SELECT substring(created_at, 12, 5) AS time_in_hour FROM retail) GROUP BY time_in_hour
ORDER BY position
