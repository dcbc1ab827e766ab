SELECT bib_id, field_pos, sub_pos, control_number, tag, ind1, ind2, code, value AS sub_value
FROM subfields JOIN titles USING (bib_id)
