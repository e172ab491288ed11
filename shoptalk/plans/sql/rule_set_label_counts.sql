-- Posts per first-match label of each rule set, unlabelled included.
WITH posts AS (
    SELECT row_number() OVER () AS rid, text, lang FROM tweets WHERE text IS NOT NULL
), sets AS (
    SELECT DISTINCT rule_set FROM keyword_rules
), labelled AS (
    SELECT s.rule_set, p.rid, (
        SELECT arg_min(r.label, r.priority) FROM keyword_rules r
        WHERE r.rule_set = s.rule_set
          AND contains(CASE WHEN s.rule_set = 'language' THEN p.lang ELSE p.text END, r.keyword)) AS label
    FROM posts p, sets s
)
SELECT rule_set, label, count(*) AS posts FROM labelled GROUP BY rule_set, label
