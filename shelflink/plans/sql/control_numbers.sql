SELECT bib_id, control_number AS value FROM titles
