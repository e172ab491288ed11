-- Posts named by delete notices in the capture lines: who deleted, when first, notices, rows removed.
WITH cleaned AS (
    SELECT line_id, received_at,
           regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g') AS s
    FROM tweet_lines
), notices AS (
    SELECT line_id, received_at,
           CAST(json_extract(s, '$.delete.status.id') AS BIGINT) AS tweet_id,
           CASE WHEN json_type(s, '$.delete.status.user_id') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract(s, '$.delete.status.user_id') AS BIGINT) END AS user_id
    FROM cleaned
    WHERE json_valid(s) AND json_type(s) = 'OBJECT' AND json_type(s, '$.delete.status.id') IN ('UBIGINT', 'BIGINT')
), per AS (
    SELECT tweet_id, arg_min(user_id, (received_at, line_id)) AS notice_user_id,
           min(received_at) AS first_notice_at, count(*) AS notices
    FROM notices GROUP BY tweet_id
)
SELECT per.tweet_id, notice_user_id, first_notice_at, notices, r.rows_removed
FROM per JOIN (SELECT id AS tweet_id, count(*) AS rows_removed FROM tweets GROUP BY id) r USING (tweet_id)
