WITH claims AS (SELECT p244 AS lc_id, count(*) AS n_rows, count(DISTINCT wd) AS n_entities FROM id_lookup GROUP BY ALL),
filled AS (
    SELECT row_no, count(*)::INT AS n_values
    FROM (UNPIVOT ordered_lookup ON COLUMNS(* EXCLUDE (row_no)))
    WHERE value <> ''
    GROUP BY ALL
)
SELECT lc_id, wd, wp, p214 AS viaf_id, n_values, n_rows, n_entities
FROM chosen JOIN filled USING (row_no) JOIN claims USING (lc_id)
