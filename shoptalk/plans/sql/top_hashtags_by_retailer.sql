-- The five most used hashtags in each retailer's retail posts.
WITH posts AS (
    SELECT row_number() OVER () AS rid, * FROM tweets WHERE text IS NOT NULL
), labels AS (
    SELECT p.rid, arg_min(r.label, r.priority) AS ecomsite
    FROM posts p JOIN keyword_rules r ON r.rule_set = 'retailer' AND contains(p.text, r.keyword)
    GROUP BY p.rid
), retail AS (
    SELECT p.*, l.ecomsite FROM posts p JOIN labels l USING (rid)
), tags AS (
    SELECT ecomsite, h.text AS hashtagText FROM (SELECT ecomsite, unnest(entities.hashtags) AS h FROM retail)
    WHERE h.text IS NOT NULL
), counts AS (
    SELECT ecomsite, hashtagText, count(*) AS count FROM tags GROUP BY 1, 2
)
SELECT ecomsite, CAST(rank AS INTEGER) AS rank, hashtagText, count FROM (
    SELECT *, row_number() OVER (PARTITION BY ecomsite ORDER BY count DESC, hashtagText) AS rank FROM counts
) WHERE rank <= 5
