-- Row counts of the named relations of the labelling chain.
WITH posts AS (
    SELECT row_number() OVER () AS rid, * FROM tweets WHERE text IS NOT NULL
), labels AS (
    SELECT p.rid, arg_min(r.label, r.priority) AS ecomsite
    FROM posts p JOIN keyword_rules r ON r.rule_set = 'retailer' AND contains(p.text, r.keyword)
    GROUP BY p.rid
), retail AS (
    SELECT p.*, l.ecomsite FROM posts p JOIN labels l USING (rid)
), flags AS (
    SELECT rid,
        EXISTS (SELECT 1 FROM keyword_rules r WHERE r.rule_set = 'category' AND contains(t.text, r.keyword)) AS has_category,
        EXISTS (SELECT 1 FROM keyword_rules r WHERE r.rule_set = 'language' AND contains(t.lang, r.keyword)) AS has_language,
        EXISTS (SELECT 1 FROM keyword_rules r WHERE r.rule_set = 'offer' AND contains(t.text, r.keyword)) AS has_offer
    FROM retail t
)
SELECT * FROM (VALUES
    ('raw', (SELECT count(*) FROM tweets)),
    ('posts', (SELECT count(*) FROM posts)),
    ('retail', (SELECT count(*) FROM retail)),
    ('with_category', (SELECT count(*) FROM retail)),
    ('categorized', (SELECT count(*) FROM flags WHERE has_category)),
    ('with_language', (SELECT count(*) FROM flags WHERE has_language)),
    ('with_offer', (SELECT count(*) FROM flags WHERE has_offer)),
    ('tags', (SELECT count(*) FROM (SELECT unnest(entities.hashtags) AS h FROM posts WHERE lang = 'en') WHERE h.text IS NOT NULL))
) AS v(relation, rows)
