-- Hashtag occurrences in posts whose language code is exactly en, twelve largest.
WITH tags AS (
    SELECT h.text AS hashtagText
    FROM (SELECT unnest(entities.hashtags) AS h FROM tweets WHERE text IS NOT NULL AND lang = 'en')
    WHERE h.text IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, hashtagText ASC NULLS FIRST) AS INTEGER) AS rank,
       hashtagText, count(*) AS count
FROM tags GROUP BY hashtagText
ORDER BY rank LIMIT 12
