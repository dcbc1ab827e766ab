WITH entries AS (
    SELECT lc_id, bib_id, CASE WHEN bool_or(tag LIKE '6%') THEN 'about' ELSE 'by' END AS relation
    FROM fields
    WHERE lc_id IS NOT NULL AND suppressed IS NOT TRUE
    GROUP BY ALL
),
named AS (
    SELECT bib_id, first(value ORDER BY field_pos, sub_pos) AS title
    FROM subfields
    WHERE tag = '245' AND code = 'a'
    GROUP BY ALL
)
SELECT lc_id, bib_id, relation, title,
    row_number() OVER (PARTITION BY lc_id ORDER BY relation, title NULLS LAST, bib_id) AS list_no,
    count(*) OVER (PARTITION BY lc_id) AS n_records
FROM entries LEFT JOIN named USING (bib_id)
