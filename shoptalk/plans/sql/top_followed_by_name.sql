-- The follower report as one row per screen name: its first rank and last value.
WITH report AS (
    SELECT CAST(row_number() OVER (ORDER BY count DESC NULLS LAST, screen_name ASC NULLS FIRST) AS INTEGER) AS rank, screen_name, count
    FROM (SELECT "user".screen_name AS screen_name, "user".followers_count AS count FROM tweets)
    ORDER BY rank LIMIT 10
)
SELECT min(rank) AS first_rank, screen_name, arg_max(count, rank) AS count FROM report GROUP BY screen_name ORDER BY first_rank
