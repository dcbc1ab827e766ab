WITH RECURSIVE
subjects AS (SELECT lc_id, broader_ids FROM authority_headings WHERE tag = '150'),
edges AS (
    SELECT * FROM (SELECT lc_id AS narrower, unnest(broader_ids) AS broader FROM subjects)
    WHERE broader IN (SELECT lc_id FROM subjects)
),
lineage AS (
    SELECT lc_id, lc_id AS ancestor FROM subjects
    UNION
    SELECT lc_id, broader FROM lineage JOIN edges ON ancestor = narrower
)
SELECT ancestor AS lc_id, count(DISTINCT l.lc_id) - 1 AS n_narrower,
    count(DISTINCT bib_id) FILTER (l.lc_id = ancestor) AS n_direct, count(DISTINCT bib_id) AS n_records
FROM lineage l LEFT JOIN fields USING (lc_id)
GROUP BY ancestor
