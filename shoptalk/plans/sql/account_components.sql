-- Connected components of the undirected mention graph, named by their smallest account id.
WITH RECURSIVE cur AS (
    SELECT * FROM tweets
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY captured_at DESC, retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST, text IS NULL, "user".id IS NULL, (created_at IS NULL)::INT + (text IS NULL)::INT + (lang IS NULL)::INT + (retweet_count IS NULL)::INT + (favorite_count IS NULL)::INT + (in_reply_to_status_id IS NULL)::INT + (in_reply_to_user_id IS NULL)::INT + (retweeted_status IS NULL)::INT + (place IS NULL)::INT + (entities IS NULL)::INT + ("user" IS NULL)::INT) = 1
), targets AS (
    SELECT id, "user".id AS src, unnest(list_concat(
        coalesce(list_transform(entities.user_mentions, lambda m: m.id), []),
        [in_reply_to_user_id, retweeted_status."user".id])) AS dst
    FROM cur WHERE "user".id IS NOT NULL
), edges AS (
    SELECT DISTINCT src AS a, dst AS b FROM targets WHERE dst IS NOT NULL AND dst <> src
    UNION SELECT DISTINCT dst, src FROM targets WHERE dst IS NOT NULL AND dst <> src
), reach(node, label) AS (
    SELECT a, a FROM edges
    UNION
    SELECT e.b, r.label FROM reach r JOIN edges e ON e.a = r.node
), labels AS (
    SELECT node, min(label) AS component FROM reach GROUP BY node
)
SELECT node AS user_id, component AS component_id, count(*) OVER (PARTITION BY component) AS component_size FROM labels
