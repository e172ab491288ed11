-- One consensus label set per annotated post from each annotator's latest answer.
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
)
SELECT c.tweet_id, c.annotators, c.category, c.is_promotional, c.sentiment,
       CASE WHEN c.category IS NOT NULL THEN
           (SELECT count(*) FILTER (WHERE l.category = c.category) / count(*) FROM latest l
            WHERE l.tweet_id = c.tweet_id AND l.category IS NOT NULL) END AS agreement
FROM consensus c
