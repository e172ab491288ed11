-- Pairs of distinct tags used together in at least five current posts.
WITH cur AS (
    SELECT *, CASE WHEN regexp_full_match(created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')
              AND strftime(try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y'), '%a') = substr(created_at, 1, 3)
         THEN try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') END AS post_time FROM tweets
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY captured_at DESC, retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST, text IS NULL, "user".id IS NULL, (created_at IS NULL)::INT + (text IS NULL)::INT + (lang IS NULL)::INT + (retweet_count IS NULL)::INT + (favorite_count IS NULL)::INT + (in_reply_to_status_id IS NULL)::INT + (in_reply_to_user_id IS NULL)::INT + (retweeted_status IS NULL)::INT + (place IS NULL)::INT + (entities IS NULL)::INT + ("user" IS NULL)::INT) = 1
), clabels AS (
    SELECT c.id, arg_min(r.label, r.priority) AS ecomsite
    FROM cur c JOIN keyword_rules r ON r.rule_set = 'retailer' AND contains(c.text, r.keyword)
    WHERE c.text IS NOT NULL GROUP BY c.id
), cretail AS (
    SELECT c.*, l.ecomsite FROM cur c JOIN clabels l USING (id)
), tags AS (
    SELECT DISTINCT id, h.text AS tag FROM (SELECT id, unnest(entities.hashtags) AS h FROM cur) WHERE h.text IS NOT NULL
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM tags a JOIN tags b ON a.id = b.id AND a.tag < b.tag GROUP BY 1, 2 HAVING count(*) >= 5
