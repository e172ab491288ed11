-- Posts containing each rule keyword, and posts the rule labels first.
WITH posts AS (
    SELECT row_number() OVER () AS rid, text, lang FROM tweets WHERE text IS NOT NULL
), hits AS (
    SELECT p.rid, r.rule_id, r.rule_set, r.priority FROM posts p JOIN keyword_rules r
    ON contains(CASE WHEN r.rule_set = 'language' THEN p.lang ELSE p.text END, r.keyword)
), wins AS (
    SELECT rid, rule_set, arg_min(rule_id, priority) AS rule_id FROM hits GROUP BY rid, rule_set
)
SELECT k.rule_id, k.rule_set, k.keyword, k.label,
       (SELECT count(*) FROM hits h WHERE h.rule_id = k.rule_id) AS hits,
       (SELECT count(*) FROM wins w WHERE w.rule_id = k.rule_id) AS wins
FROM keyword_rules k
