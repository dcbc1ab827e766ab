SELECT lc_id, heading_text AS used_text, heading,
    CASE WHEN list_contains(variants, heading_text) THEN 'variant'
        WHEN regexp_replace(lower(nfc_normalize(heading_text)), ' +', ' ', 'g')
            = regexp_replace(lower(nfc_normalize(heading)), ' +', ' ', 'g') THEN 'form'
        ELSE 'other'
    END AS conflict_kind,
    count(*) AS n_fields, count(DISTINCT bib_id) AS n_records
FROM headings JOIN authority_headings USING (lc_id)
WHERE heading_text <> heading
GROUP BY ALL
