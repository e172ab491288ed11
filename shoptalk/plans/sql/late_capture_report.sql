-- Per UTC capture day: rows, rows captured over an hour after posting, largest delay.
WITH timed AS (
    SELECT CAST(captured_at AS DATE) AS capture_day,
           (epoch_us(captured_at::TIMESTAMP) - epoch_us(CASE WHEN regexp_full_match(created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')
              AND strftime(try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y'), '%a') = substr(created_at, 1, 3)
         THEN try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') END)) / 1e6 AS lag
    FROM tweets
)
SELECT capture_day, count(*) AS rows, count(*) FILTER (WHERE lag > 3600) AS late_rows,
       max(lag) AS max_lag_seconds, count(*) FILTER (WHERE lag > 3600) / count(*) AS late_share
FROM timed WHERE lag IS NOT NULL GROUP BY 1
