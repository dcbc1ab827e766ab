WITH RECURSIVE
edges AS (
    SELECT DISTINCT * FROM (SELECT lc_id, unnest(broader_ids) AS broader_id, heading FROM authority_headings)
    WHERE broader_id IS NOT NULL
),
reach AS (
    SELECT lc_id AS origin, lc_id AS reached FROM authority_headings
    UNION
    SELECT origin, broader_id FROM reach JOIN edges ON reached = lc_id
),
mutual AS (
    SELECT origin AS lc_id, reached AS broader_id, min(reached) OVER own AS loop_id, count(*) OVER own AS n_members
    FROM (SELECT origin, reached FROM reach INTERSECT SELECT reached, origin FROM reach)
    WINDOW own AS (PARTITION BY origin)
)
SELECT lc_id, broader_id, heading, 'loop' AS fault, loop_id, n_members FROM edges JOIN mutual USING (lc_id, broader_id)
UNION ALL
SELECT *, 'unknown', NULL, NULL FROM edges WHERE broader_id NOT IN (SELECT lc_id FROM authority_headings)
