WITH RECURSIVE
finals AS (
    SELECT lc_id, lc_id AS final_id FROM authority_headings WHERE replaced_by IS NULL
    UNION
    SELECT a.lc_id, final_id FROM finals JOIN authority_headings a ON a.replaced_by = finals.lc_id
),
fixes AS (
    SELECT bib_id, field_pos, t.heading, nullif(t.dates, '') AS dates, t.uri, t.lc_id IS NULL AS unresolved,
        h.lc_id <> t.lc_id AS relinked, heading_text <> t.heading AS reworded
    FROM headings h
    JOIN authority_headings a ON a.lc_id = h.lc_id AND right(a.tag, 2) = right(h.tag, 2)
    LEFT JOIN finals ON finals.lc_id = h.lc_id
    LEFT JOIN authority_headings t ON t.lc_id = final_id AND right(t.tag, 2) = right(h.tag, 2)
),
final_subfields AS (
    SELECT bib_id, field_pos, sub_pos, code,
        CASE WHEN relinked AND code = 'd' THEN dates
            WHEN reworded AND code = 'a' AND sub_pos = min(sub_pos) OVER (PARTITION BY bib_id, field_pos, code)
                THEN heading || regexp_extract(value, '[ ,.]*$')
            ELSE value
        END AS value
    FROM subfields LEFT JOIN fixes USING (bib_id, field_pos)
    WHERE (relinked AND (code = '0' OR code = 'd' AND dates IS NULL)) IS NOT TRUE
    UNION ALL
    SELECT bib_id, field_pos, NULL, '0', uri FROM fixes WHERE relinked
),
contents AS (
    SELECT bib_id, field_pos, string_agg(concat('$', code, value), '' ORDER BY sub_pos NULLS LAST) AS content
    FROM final_subfields
    GROUP BY ALL
),
bodies AS (
    SELECT bib_id, count(*) FILTER (relinked) AS relinked, count(*) FILTER (reworded) AS reworded,
        count(*) FILTER (unresolved) AS unresolved,
        string_agg(concat(chr(10), field.tag, ' ', field.ind1, field.ind2, content), '' ORDER BY field_pos) AS body
    FROM raw_fields LEFT JOIN contents USING (bib_id, field_pos) LEFT JOIN fixes USING (bib_id, field_pos)
    GROUP BY bib_id
)
SELECT bib_id, coalesce(relinked, 0)::INT AS n_relinked, coalesce(reworded, 0)::INT AS n_reworded,
    coalesce(unresolved, 0)::INT AS n_unresolved,
    concat(leader, array_to_string([concat(chr(10), c.tag, ' ', c.value) FOR c IN controlfields], ''), body)
        AS marc_text
FROM bib_records LEFT JOIN bodies USING (bib_id)
