-- Every post of a reply thread with its thread's root and its reply hops from it.
WITH RECURSIVE ids AS (
    SELECT DISTINCT id FROM tweets
), parents AS (
    SELECT id, min(in_reply_to_status_id) AS parent FROM tweets
    WHERE in_reply_to_status_id IS NOT NULL AND in_reply_to_status_id IN (SELECT id FROM ids)
    GROUP BY id
), walk(node, root, depth) AS (
    SELECT id, id, 0 FROM ids WHERE id NOT IN (SELECT id FROM parents)
    UNION ALL
    SELECT p.id, w.root, w.depth + 1 FROM parents p JOIN walk w ON p.parent = w.node
)
SELECT node AS tweet_id, root AS root_id, CAST(depth AS INTEGER) AS depth
FROM walk WHERE root IN (SELECT root FROM walk WHERE depth > 0)
