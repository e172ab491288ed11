-- Groups of posts linked by reposts and replies, with their posts, authors and root.
WITH RECURSIVE ids AS (
    SELECT DISTINCT id FROM tweets
), links AS (
    SELECT DISTINCT id, to_id FROM (
        SELECT id, retweeted_status.id AS to_id FROM tweets
        UNION ALL SELECT id, in_reply_to_status_id FROM tweets
    ) WHERE to_id IS NOT NULL AND to_id IN (SELECT id FROM ids)
), edges AS (
    SELECT id AS a, to_id AS b FROM links WHERE id <> to_id
    UNION SELECT to_id, id FROM links WHERE id <> to_id
), reach(node, label) AS (
    SELECT a, a FROM edges
    UNION
    SELECT e.b, r.label FROM reach r JOIN edges e ON e.a = r.node
), members AS (
    SELECT node AS id, min(label) AS cascade_id FROM reach GROUP BY node
)
SELECT m.cascade_id, count(*) AS posts,
       (SELECT count(DISTINCT t."user".id) FROM tweets t JOIN members m2 ON m2.id = t.id WHERE m2.cascade_id = m.cascade_id) AS authors,
       min(m.id) FILTER (WHERE m.id NOT IN (SELECT id FROM links)) AS root_id
FROM members m GROUP BY m.cascade_id
