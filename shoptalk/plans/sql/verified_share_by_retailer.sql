-- Share of retail posts by verified accounts, per retailer.
WITH posts AS (
    SELECT row_number() OVER () AS rid, * FROM tweets WHERE text IS NOT NULL
), labels AS (
    SELECT p.rid, arg_min(r.label, r.priority) AS ecomsite
    FROM posts p JOIN keyword_rules r ON r.rule_set = 'retailer' AND contains(p.text, r.keyword)
    GROUP BY p.rid
), retail AS (
    SELECT p.*, l.ecomsite FROM posts p JOIN labels l USING (rid)
)
SELECT ecomsite, count(*) AS posts,
       count(*) FILTER (WHERE "user".verified) AS verified_posts,
       count(*) FILTER (WHERE "user".verified IS NULL) AS unknown,
       CASE WHEN count(*) - count(*) FILTER (WHERE "user".verified IS NULL) > 0
            THEN count(*) FILTER (WHERE "user".verified) / (count(*) - count(*) FILTER (WHERE "user".verified IS NULL)) END AS share
FROM retail GROUP BY ecomsite
