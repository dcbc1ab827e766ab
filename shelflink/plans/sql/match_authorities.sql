SELECT bib_id, field_pos, tag, lc_id, wd IS NOT NULL AS is_matched, wd, wp, p214 AS viaf_id
FROM fields LEFT JOIN chosen USING (lc_id)
WHERE lc_id IS NOT NULL
