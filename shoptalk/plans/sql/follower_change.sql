-- Followers at each account's first and last captured row.
WITH rows AS (
    SELECT "user".id AS user_id, "user".followers_count AS f, captured_at
    FROM tweets WHERE "user".id IS NOT NULL AND "user".followers_count IS NOT NULL
), ends AS (
    SELECT user_id,
           arg_min(f, (captured_at, f)) AS first_followers,
           arg_max(f, (captured_at, f)) AS last_followers,
           count(*) AS rows
    FROM rows GROUP BY user_id
)
SELECT user_id, first_followers, last_followers, last_followers - first_followers AS change, rows FROM ends
