WITH RECURSIVE uses(node, hub) AS (
    SELECT 'user ' || user_id, 'device ' || device_id FROM stored_transactions WHERE device_id <> ''
    UNION
    SELECT 'user ' || user_id, 'merchant ' || merchant_id FROM stored_transactions WHERE merchant_id <> ''
),
edges(node, neighbour) AS (SELECT node, hub FROM uses UNION ALL SELECT hub, node FROM uses),
degrees AS (
    SELECT node, count(*) AS links, node IN (SELECT 'user ' || user_id FROM ${confirmed_fraud_users}) AS is_source
    FROM edges GROUP BY node
),
nodes AS (SELECT *, if(is_source, 1 / count(*) OVER (PARTITION BY is_source), 0) AS start FROM degrees),
scores(iteration, node, score, links) AS (
    SELECT 0, node, start, links FROM nodes
    UNION ALL
    SELECT iteration + 1, nodes.node, 0.15 * start + 0.85 * sum(score / scores.links), nodes.links
    FROM scores JOIN edges USING (node) JOIN nodes ON nodes.node = neighbour
    WHERE iteration < 20
    GROUP BY iteration, nodes.node, start, nodes.links
)
SELECT substr(node, 6)::BIGINT AS user_id, is_source, nodes.links, score AS risk
FROM scores JOIN nodes USING (node)
WHERE iteration = 20 AND starts_with(node, 'user ')
