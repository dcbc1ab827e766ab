SELECT bib_id, field_pos, tag, lc_id FROM fields WHERE lc_id IS NOT NULL
