-- Distinct accounts and rows per account-creation year, newest first.
SELECT substring("user".created_at, 27, 4) AS year, count(DISTINCT "user".id) AS accounts, count(*) AS rows
FROM tweets WHERE "user".id IS NOT NULL AND "user".created_at IS NOT NULL
GROUP BY 1 ORDER BY year DESC
