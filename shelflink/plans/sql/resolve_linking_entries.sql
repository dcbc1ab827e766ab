WITH owners AS (SELECT DISTINCT bib_id, value FROM subfields WHERE tag = '035' AND code = 'a' AND value <> '')
SELECT e.bib_id, field_pos, sub_pos, tag, e.value AS target_number, count(o.bib_id) AS n_targets,
    min(o.bib_id) AS target_bib_id
FROM subfields e LEFT JOIN owners o ON e.value = o.value AND e.bib_id <> o.bib_id
WHERE code = 'w' AND regexp_full_match(tag, '7[67][0-9]|78[0-7]')
GROUP BY ALL
