-- Retail posts per retailer by the author account's age at posting, in four bands.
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
), aged AS (
    SELECT ecomsite, floor((epoch_us(post_time) - epoch_us(CASE WHEN regexp_full_match("user".created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')
              AND strftime(try_strptime("user".created_at, '%a %b %d %H:%M:%S +0000 %Y'), '%a') = substr("user".created_at, 1, 3)
         THEN try_strptime("user".created_at, '%a %b %d %H:%M:%S +0000 %Y') END)) / 86400000000.0) AS age
    FROM retail WHERE post_time IS NOT NULL
)
SELECT ecomsite,
       CASE WHEN age < 30 THEN 'under_30d' WHEN age < 365 THEN '30d_1y' WHEN age < 1825 THEN '1y_5y' ELSE 'over_5y' END AS band,
       count(*) AS posts
FROM aged WHERE age IS NOT NULL GROUP BY 1, 2
