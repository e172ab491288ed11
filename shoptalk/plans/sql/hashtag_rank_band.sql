-- Ranks 2 to 11 of the hashtag report.
WITH tags AS (
    SELECT h.text AS hashtagText
    FROM (SELECT unnest(entities.hashtags) AS h FROM tweets WHERE text IS NOT NULL AND lang = 'en')
    WHERE h.text IS NOT NULL
), report AS (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, hashtagText) AS INTEGER) AS rank, hashtagText, count(*) AS count
    FROM tags GROUP BY hashtagText ORDER BY rank LIMIT 12
)
SELECT * FROM report WHERE rank BETWEEN 2 AND 11 ORDER BY rank
