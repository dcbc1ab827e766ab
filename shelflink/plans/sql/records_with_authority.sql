SELECT bib_id, control_number, count(*)::INT AS n_fields, count(DISTINCT lc_id)::INT AS n_ids
FROM fields
WHERE lc_id IS NOT NULL
GROUP BY ALL
