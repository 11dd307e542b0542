WITH RECURSIVE links AS (SELECT * FROM ${account_merchant_links} WHERE has_fraud),
peeled AS (
    SELECT 0 AS step, node_kind, node_id, count(*) AS core_degree FROM links GROUP BY ALL
    UNION ALL
    SELECT a.step + 1, a.node_kind, a.node_id, count(*) FILTER (b.core_degree >= 2)
    FROM peeled a
    JOIN links l ON l.node_kind = a.node_kind AND l.node_id = a.node_id
    JOIN peeled b ON b.node_kind = l.other_kind AND b.node_id = l.other_id
    WHERE a.core_degree >= 2 AND (SELECT min(core_degree) FROM peeled) < 2
    GROUP BY a.step, a.node_kind, a.node_id
)
SELECT node_kind, node_id, core_degree
FROM peeled
WHERE step = (SELECT max(step) FROM peeled) AND core_degree >= 2
