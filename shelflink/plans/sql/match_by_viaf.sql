WITH cited AS (
    SELECT bib_id, field_pos, arg_max(regexp_extract(link, '/viaf/([0-9]+)/?$', 1), sub_pos) AS viaf_id
    FROM subfields JOIN fields USING (bib_id, field_pos)
    WHERE lc_id IS NULL AND regexp_matches(link, '/viaf/[0-9]+/?$')
    GROUP BY ALL
)
SELECT bib_id, field_pos, viaf_id, first(wd ORDER BY row_no) AS wd, nullif(first(p244 ORDER BY row_no), '') AS lc_id,
    count(DISTINCT wd) AS n_entities
FROM cited LEFT JOIN ordered_lookup ON viaf_id = p214
GROUP BY ALL
