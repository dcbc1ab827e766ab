SELECT bib_id, field_pos, lc_id, control_number, first_a
FROM fields ANTI JOIN chosen USING (lc_id)
WHERE lc_id IS NOT NULL
