WITH
published AS (
    SELECT DISTINCT bib_id FROM bib_records JOIN holdings USING (bib_id)
    WHERE suppressed IS NOT TRUE AND kind IN ('physical', 'electronic')
),
entities AS (
    SELECT line_no, try_cast(regexp_replace(line_text, ',$', '') AS JSON) AS entity FROM entity_dump
),
items AS (
    SELECT entity ->> 'id' AS wd,
        json_extract(entity, '$.labels.*.value') || json_extract(entity, '$.aliases.*[*].value') AS names
    FROM entities
    WHERE json_type(entity, '$.id') = 'VARCHAR' AND contains(wd, 'Q')
    QUALIFY row_number() OVER (
        PARTITION BY wd ORDER BY try_cast(entity ->> 'lastrevid' AS BIGINT) DESC NULLS LAST, line_no DESC
    ) = 1
),
linked_texts AS (
    SELECT lc_id, heading AS text FROM authority_headings
    UNION ALL
    SELECT lc_id, unnest(variants) FROM authority_headings
    UNION ALL
    SELECT lc_id, unnest([json_extract_string(name, '$') FOR name IN names IF json_type(name) = 'VARCHAR'])
    FROM chosen JOIN items USING (wd)
),
texts AS (
    SELECT bib_id, value AS text, true AS is_own
    FROM subfields s LEFT JOIN headings h USING (bib_id, field_pos)
    WHERE code = 'a' AND (s.tag IN ('245', '520') OR h.tag IS NOT NULL) OR code = 'b' AND s.tag = '245'
    UNION ALL
    SELECT bib_id, text, false FROM (SELECT DISTINCT bib_id, lc_id FROM headings) JOIN linked_texts USING (lc_id)
),
occurrences AS (
    SELECT bib_id, is_own, unnest(regexp_extract_all(lower(nfc_normalize(text)), '[\pL\pM\pN]+')) AS term
    FROM texts JOIN published USING (bib_id)
)
SELECT term, bib_id, count(*) FILTER (is_own) AS n_own, count(*) FILTER (NOT is_own) AS n_linked,
    count(*) OVER (PARTITION BY term) AS n_records
FROM occurrences
GROUP BY term, bib_id
