-- Rows with an author id per account-creation year cut from the profile time text, newest first.
SELECT CAST(row_number() OVER (ORDER BY year DESC) AS INTEGER) AS position, year, count
FROM (
    SELECT substring("user".created_at, 27, 4) AS year, count("user".id) AS count
    FROM tweets WHERE "user".created_at IS NOT NULL GROUP BY 1
)
ORDER BY position
