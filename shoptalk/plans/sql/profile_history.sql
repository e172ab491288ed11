-- One row per account and unbroken stretch of the same screen name and verified flag.
WITH rows AS (
    SELECT "user".id AS user_id, captured_at, "user".screen_name AS sn, "user".verified AS v
    FROM tweets WHERE "user".id IS NOT NULL
), ordered AS (
    SELECT *, lag(sn) OVER w AS psn, lag(v) OVER w AS pv, row_number() OVER w AS pos
    FROM rows WINDOW w AS (PARTITION BY user_id ORDER BY captured_at, sn ASC NULLS FIRST)
), starts AS (
    SELECT * FROM ordered WHERE pos = 1 OR sn IS DISTINCT FROM psn OR v IS DISTINCT FROM pv
), versions AS (
    SELECT user_id, captured_at AS valid_from,
           lead(captured_at) OVER (PARTITION BY user_id ORDER BY captured_at, sn ASC NULLS FIRST) AS valid_to,
           sn AS screen_name, v AS verified
    FROM starts
)
SELECT *, valid_to IS NULL AS is_current FROM versions
