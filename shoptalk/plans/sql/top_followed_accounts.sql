-- The ten accounts with the most followers, each once, with their latest screen name.
WITH rows AS (
    SELECT "user".id AS user_id, "user".screen_name AS screen_name, "user".followers_count AS followers, captured_at
    FROM tweets WHERE "user".id IS NOT NULL AND "user".followers_count IS NOT NULL
), named AS (
    SELECT user_id, screen_name FROM rows
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY captured_at DESC, followers DESC, screen_name ASC NULLS LAST) = 1
), best AS (
    SELECT user_id, max(followers) AS followers FROM rows GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY followers DESC, user_id) AS INTEGER) AS rank, user_id, screen_name, followers
FROM best JOIN named USING (user_id)
ORDER BY rank LIMIT 10
