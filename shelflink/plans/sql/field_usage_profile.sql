SELECT tag, code, count(*) AS n_subfields, count(DISTINCT (bib_id, field_pos)) AS n_fields,
    count(DISTINCT bib_id) AS n_records, count(*) FILTER (coalesce(value, '') = '') AS n_blank,
    count(DISTINCT value) AS n_values, max(length(value))::INT AS max_length,
    count(DISTINCT bib_id) / (SELECT count(*) FROM bib_records) AS record_share
FROM subfields
GROUP BY tag, code
