-- Root, depth and cycle flag of each current subscription's predecessor chain, by a recursive walk.
WITH RECURSIVE s AS (SELECT subscription_id AS id, previous_subscription_id AS prev FROM {{subscriptions}} x),
nodes AS (SELECT id, CASE WHEN prev IN (SELECT id FROM s) THEN prev END AS parent FROM s),
walk(start, node, depth, path) AS (
    SELECT id, id, 0, [id] FROM nodes
    UNION ALL
    SELECT w.start, n.parent, w.depth + 1, list_append(w.path, n.parent)
    FROM walk w JOIN nodes n ON n.id = w.node
    WHERE n.parent IS NOT NULL AND NOT list_contains(w.path, n.parent)
),
last AS (
    SELECT start, node, depth FROM walk
    QUALIFY row_number() OVER (PARTITION BY start ORDER BY depth DESC) = 1
)
SELECT l.start AS subscription_id,
       CASE WHEN n.parent IS NULL THEN l.node END AS root_subscription_id,
       CASE WHEN n.parent IS NULL THEN CAST(l.depth AS INTEGER) END AS chain_depth,
       n.parent IS NOT NULL AS in_cycle
FROM last l JOIN nodes n ON n.id = l.node
