-- Days on which a retailer's current posts reach twice its mean over the three days before.
WITH cur AS (
    SELECT * FROM tweets
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY captured_at DESC, retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST, text IS NULL, "user".id IS NULL, (created_at IS NULL)::INT + (text IS NULL)::INT + (lang IS NULL)::INT + (retweet_count IS NULL)::INT + (favorite_count IS NULL)::INT + (in_reply_to_status_id IS NULL)::INT + (in_reply_to_user_id IS NULL)::INT + (retweeted_status IS NULL)::INT + (place IS NULL)::INT + (entities IS NULL)::INT + ("user" IS NULL)::INT) = 1
), clabels AS (
    SELECT c.id, arg_min(r.label, r.priority) AS ecomsite, CAST(CASE WHEN regexp_full_match(created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')
              AND strftime(try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y'), '%a') = substr(created_at, 1, 3)
         THEN try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') END AS DATE) AS day
    FROM cur c JOIN keyword_rules r ON r.rule_set = 'retailer' AND contains(c.text, r.keyword)
    WHERE c.text IS NOT NULL GROUP BY c.id, c.created_at
), daily AS (
    SELECT day, ecomsite, count(*) AS posts FROM clabels WHERE day IS NOT NULL GROUP BY 1, 2
), calendar AS (
    SELECT e.ecomsite, CAST(d AS DATE) AS day
    FROM (SELECT DISTINCT ecomsite FROM daily) e,
         generate_series((SELECT min(day) FROM daily), (SELECT max(day) FROM daily), INTERVAL 1 DAY) AS g(d)
), filled AS (
    SELECT c.day, c.ecomsite, coalesce(d.posts, 0) AS posts FROM calendar c LEFT JOIN daily d USING (ecomsite, day)
), based AS (
    SELECT *, avg(posts) OVER w AS baseline, count(*) OVER w AS n
    FROM filled WINDOW w AS (PARTITION BY ecomsite ORDER BY day ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT day, ecomsite, posts, baseline, CASE WHEN baseline > 0 THEN posts / baseline END AS ratio
FROM based WHERE n = 3 AND posts >= 20 AND posts >= 2 * baseline
