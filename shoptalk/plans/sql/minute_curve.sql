-- The minute report with each HH:mm key as a fractional hour.
WITH posts AS (
    SELECT row_number() OVER () AS rid, *, CASE WHEN regexp_full_match(created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')
              AND strftime(try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y'), '%a') = substr(created_at, 1, 3)
         THEN try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') END AS post_time FROM tweets WHERE text IS NOT NULL
), labels AS (
    SELECT p.rid, arg_min(r.label, r.priority) AS ecomsite
    FROM posts p JOIN keyword_rules r ON r.rule_set = 'retailer' AND contains(p.text, r.keyword)
    GROUP BY p.rid
), retail AS (
    SELECT p.*, l.ecomsite FROM posts p JOIN labels l USING (rid)
), report AS (
    SELECT CAST(row_number() OVER (ORDER BY time_in_hour ASC NULLS FIRST) AS INTEGER) AS position, time_in_hour, count(*) AS count
    FROM (SELECT substring(created_at, 12, 5) AS time_in_hour FROM retail) GROUP BY time_in_hour
)
SELECT position, time_in_hour, count,
       CASE WHEN regexp_full_match(substring(time_in_hour, 1, 2), '[0-9]+') AND regexp_full_match(substring(time_in_hour, 4, 2), '[0-9]+')
            THEN CAST(substring(time_in_hour, 1, 2) AS INTEGER) + CAST(substring(time_in_hour, 4, 2) AS INTEGER) / 60.0 END AS hour_fraction
FROM report ORDER BY position
