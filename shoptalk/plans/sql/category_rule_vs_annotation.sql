-- Confusion table of the category keyword rule (OTHER when none) against the consensus category.
WITH latest AS (
    SELECT * FROM post_annotations
    QUALIFY row_number() OVER (PARTITION BY tweet_id, annotator ORDER BY annotated_at DESC, annotation_id DESC) = 1
), votes AS (
    SELECT tweet_id, 'category' AS field, category AS value FROM latest WHERE category IS NOT NULL
    UNION ALL SELECT tweet_id, 'is_promotional', CAST(is_promotional AS VARCHAR) FROM latest WHERE is_promotional IS NOT NULL
    UNION ALL SELECT tweet_id, 'sentiment', sentiment FROM latest WHERE sentiment IS NOT NULL
), counted AS (
    SELECT tweet_id, field, value, count(*) AS n FROM votes GROUP BY ALL
), best AS (
    SELECT tweet_id, field,
           CASE WHEN count(*) FILTER (WHERE n = mx) = 1 THEN max(value) FILTER (WHERE n = mx) END AS value
    FROM (SELECT *, max(n) OVER (PARTITION BY tweet_id, field) AS mx FROM counted) GROUP BY tweet_id, field
), consensus AS (
    SELECT l.tweet_id, count(DISTINCT l.annotator) AS annotators,
           (SELECT value FROM best b WHERE b.tweet_id = l.tweet_id AND field = 'category') AS category,
           CAST((SELECT value FROM best b WHERE b.tweet_id = l.tweet_id AND field = 'is_promotional') AS BOOLEAN) AS is_promotional,
           (SELECT value FROM best b WHERE b.tweet_id = l.tweet_id AND field = 'sentiment') AS sentiment
    FROM latest l GROUP BY l.tweet_id
), cur AS (
    SELECT * FROM tweets
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY captured_at DESC, retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST, text IS NULL, "user".id IS NULL, (created_at IS NULL)::INT + (text IS NULL)::INT + (lang IS NULL)::INT + (retweet_count IS NULL)::INT + (favorite_count IS NULL)::INT + (in_reply_to_status_id IS NULL)::INT + (in_reply_to_user_id IS NULL)::INT + (retweeted_status IS NULL)::INT + (place IS NULL)::INT + (entities IS NULL)::INT + ("user" IS NULL)::INT) = 1
), posts AS (
    SELECT c.tweet_id, c.category AS consensus_category,
           coalesce((SELECT arg_min(r.label, r.priority) FROM keyword_rules r
                     WHERE r.rule_set = 'category' AND contains(cur.text, r.keyword)), 'OTHER') AS rule_category
    FROM consensus c JOIN cur ON cur.id = c.tweet_id
    WHERE c.category IS NOT NULL AND cur.text IS NOT NULL
)
SELECT rule_category, consensus_category, count(DISTINCT tweet_id) AS posts FROM posts GROUP BY 1, 2
