-- The ten stored rows whose authors had the most followers.
SELECT CAST(row_number() OVER (ORDER BY count DESC NULLS LAST, screen_name ASC NULLS FIRST) AS INTEGER) AS rank,
       screen_name, count
FROM (SELECT "user".screen_name AS screen_name, "user".followers_count AS count FROM tweets)
ORDER BY rank LIMIT 10
