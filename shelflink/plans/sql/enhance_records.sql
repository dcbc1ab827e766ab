WITH final_subfields AS (
    SELECT bib_id, field_pos, sub_pos, code, value FROM subfields WHERE code IS DISTINCT FROM '0'
    UNION ALL BY NAME
    SELECT bib_id, field_pos, sub_pos, ord, '0' AS code, url AS value FROM ranked_links WHERE is_kept
),
contents AS (
    SELECT bib_id, field_pos, string_agg(concat('$', code, value), '' ORDER BY sub_pos NULLS LAST, ord) AS content,
        count(*) FILTER (code = '0') AS n_links
    FROM final_subfields
    GROUP BY ALL
),
bodies AS (
    SELECT bib_id, sum(len(list_filter(field.subfields, lambda s: s.code = '0'))) AS n_old, sum(n_links) AS n_new,
        string_agg(concat(chr(10), field.tag, ' ', field.ind1, field.ind2, content), '' ORDER BY field_pos) AS body
    FROM raw_fields LEFT JOIN contents USING (bib_id, field_pos)
    GROUP BY ALL
)
SELECT bib_id, coalesce(n_old, 0)::INT AS n_before, coalesce(n_new, 0)::INT AS n_after, n_after > n_before AS changed,
    concat(leader, array_to_string([concat(chr(10), c.tag, ' ', c.value) FOR c IN controlfields], ''), body)
        AS marc_text
FROM bib_records LEFT JOIN bodies USING (bib_id)
