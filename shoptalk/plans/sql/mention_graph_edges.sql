-- Account-to-account edges from mentions, replies and reposts of current posts.
WITH latest AS (
    SELECT * FROM tweets
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY captured_at DESC, retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST, text IS NULL, "user".id IS NULL, (created_at IS NULL)::INT + (text IS NULL)::INT + (lang IS NULL)::INT + (retweet_count IS NULL)::INT + (favorite_count IS NULL)::INT + (in_reply_to_status_id IS NULL)::INT + (in_reply_to_user_id IS NULL)::INT + (retweeted_status IS NULL)::INT + (place IS NULL)::INT + (entities IS NULL)::INT + ("user" IS NULL)::INT) = 1
), cur AS (
    SELECT * FROM latest WHERE "user".id IS NOT NULL
), targets AS (
    SELECT id, "user".id AS src, unnest(list_concat(
        coalesce(list_transform(entities.user_mentions, lambda m: m.id), []),
        [in_reply_to_user_id, retweeted_status."user".id])) AS dst
    FROM cur
), edges AS (
    SELECT DISTINCT id, src, dst FROM targets WHERE dst IS NOT NULL AND dst <> src
)
SELECT src, dst, count(*) AS posts FROM edges GROUP BY src, dst
