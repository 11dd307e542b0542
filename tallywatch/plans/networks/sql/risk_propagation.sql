WITH RECURSIVE links AS ${account_merchant_links},
degrees AS (
    SELECT
        node_kind, node_id, count(*) AS degree,
        node_kind = 'account' AND bool_or(has_fraud) AS is_seed
    FROM links
    GROUP BY node_kind, node_id
),
nodes AS (SELECT *, if(is_seed, 1 / count(*) FILTER (is_seed) OVER (), 0) AS base FROM degrees),
scores AS (
    SELECT 0 AS step, node_kind, node_id, degree, base::DOUBLE AS risk FROM nodes
    UNION ALL
    SELECT step + 1, n.node_kind, n.node_id, n.degree, 0.15 * base + 0.85 * sum(risk / s.degree)
    FROM scores s
    JOIN links l ON l.node_kind = s.node_kind AND l.node_id = s.node_id
    JOIN nodes n ON n.node_kind = l.other_kind AND n.node_id = l.other_id
    WHERE step < 10
    GROUP BY step, n.node_kind, n.node_id, n.degree, base
)
SELECT node_kind, node_id, risk FROM scores WHERE step = 10
