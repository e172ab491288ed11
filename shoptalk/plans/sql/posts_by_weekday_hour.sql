-- Retail posts per ISO weekday and UTC hour of the strictly parsed post time.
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
)
SELECT CAST(isodow(post_time) AS INTEGER) AS weekday, CAST(hour(post_time) AS INTEGER) AS hour, count(*) AS posts
FROM retail WHERE post_time IS NOT NULL GROUP BY 1, 2
