-- Distinct current posts per retailer.
WITH cur AS (
    SELECT * FROM tweets
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY captured_at DESC, retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST, text IS NULL, "user".id IS NULL, (created_at IS NULL)::INT + (text IS NULL)::INT + (lang IS NULL)::INT + (retweet_count IS NULL)::INT + (favorite_count IS NULL)::INT + (in_reply_to_status_id IS NULL)::INT + (in_reply_to_user_id IS NULL)::INT + (retweeted_status IS NULL)::INT + (place IS NULL)::INT + (entities IS NULL)::INT + ("user" IS NULL)::INT) = 1
), clabels AS (
    SELECT c.id, arg_min(r.label, r.priority) AS ecomsite
    FROM cur c JOIN keyword_rules r ON r.rule_set = 'retailer' AND contains(c.text, r.keyword)
    WHERE c.text IS NOT NULL GROUP BY c.id
), cretail AS (
    SELECT c.*, l.ecomsite FROM cur c JOIN clabels l USING (id)
)
SELECT ecomsite, count(*) AS posts FROM cretail GROUP BY ecomsite
