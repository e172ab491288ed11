-- Labelled retail rows with their UTC post day, every stored row counted.
WITH posts AS (
    SELECT row_number() OVER () AS rid, *, CAST(CASE WHEN regexp_full_match(created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')
              AND strftime(try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y'), '%a') = substr(created_at, 1, 3)
         THEN try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') END AS DATE) AS post_day FROM tweets WHERE text IS NOT NULL
), label AS (
    SELECT p.rid,
        (SELECT arg_min(r.label, r.priority) FROM keyword_rules r WHERE r.rule_set = 'retailer' AND contains(p.text, r.keyword)) AS ecomsite,
        (SELECT arg_min(r.label, r.priority) FROM keyword_rules r WHERE r.rule_set = 'category' AND contains(p.text, r.keyword)) AS category,
        (SELECT arg_min(r.label, r.priority) FROM keyword_rules r WHERE r.rule_set = 'language' AND contains(p.lang, r.keyword)) AS language,
        (SELECT arg_min(r.label, r.priority) FROM keyword_rules r WHERE r.rule_set = 'offer' AND contains(p.text, r.keyword)) AS offers
    FROM posts p
)
SELECT p.id AS tweet_id, p."user".id AS user_id, l.ecomsite, l.category, l.language, l.offers, p.post_day
FROM posts p JOIN label l USING (rid) WHERE l.ecomsite IS NOT NULL
