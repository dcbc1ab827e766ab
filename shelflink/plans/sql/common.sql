-- Flat views of the catalog and the lookup, and enhancement as a relation.
WITH
titles AS (
    SELECT *, nullif(list_filter(controlfields, lambda c: c.tag = '001')[1].value, '') AS control_number
    FROM bib_records
),
raw_fields AS (
    SELECT bib_id, (generate_subscripts(datafields, 1) - 1)::INT AS field_pos, unnest(datafields) AS field
    FROM bib_records
),
subfields AS (
    SELECT bib_id, field_pos, sub_pos, tag, ind1, ind2, item.code AS code, item.value AS value,
        CASE WHEN item.code = '0' THEN replace(item.value, '(uri) ', '') END AS link
    FROM (
        SELECT bib_id, field_pos, field.tag AS tag, field.ind1 AS ind1, field.ind2 AS ind2,
            (generate_subscripts(field.subfields, 1) - 1)::INT AS sub_pos, unnest(field.subfields) AS item
        FROM raw_fields
    )
),
named_ids AS (
    SELECT bib_id, field_pos,
        nullif(arg_max(
            CASE WHEN contains(link, 'authorities/subjects/s') THEN regexp_extract(link, '(?s)/subjects/(.*)', 1)
                ELSE regexp_extract(link, '(?s)/names/(.*)', 1) END,
            sub_pos
        ), '') AS lc_id
    FROM subfields
    WHERE regexp_matches(link, 'authorities/(subjects/s|names/)')
    GROUP BY ALL
),
fields AS (
    SELECT bib_id, field_pos, field.tag AS tag, lc_id, collection_code, control_number, suppressed,
        list_filter(field.subfields, lambda s: s.code = 'a')[1].value AS first_a
    FROM raw_fields JOIN titles USING (bib_id) LEFT JOIN named_ids USING (bib_id, field_pos)
),
headings AS (
    SELECT *, rtrim(first_a, ' ,.') AS heading_text
    FROM fields
    WHERE tag IN ('100', '110', '111', '600', '610', '650', '651', '700', '710', '830')
),
ordered_lookup AS (
    SELECT *, row_number() OVER (ORDER BY length(wd), id_lookup) AS row_no FROM id_lookup
),
chosen AS (
    SELECT *, p244 AS lc_id FROM ordered_lookup WHERE p244 <> ''
    QUALIFY row_no = min(row_no) OVER (PARTITION BY p244)
),
source_links AS (
    SELECT row_no, ord, prop, raw_value, replace(url_template, '$1', replace(raw_value, ' ', '_')) AS url
    FROM (UNPIVOT ordered_lookup ON COLUMNS(* EXCLUDE (row_no)) INTO NAME prop VALUE raw_value)
    JOIN link_sources USING (prop)
    WHERE raw_value <> ''
),
offers AS (
    SELECT bib_id, field_pos, ord, prop, url FROM fields JOIN chosen USING (lc_id) JOIN source_links USING (row_no)
),
old_links AS (
    SELECT bib_id, field_pos, sub_pos, value AS old_value, link,
        sub_pos = max(CASE WHEN regexp_matches(link, '/viaf/(sourceID/LC|LC\|)') THEN sub_pos END)
            OVER (PARTITION BY bib_id, field_pos) AS is_last_placeholder
    FROM subfields
    WHERE code = '0' AND contains(link, 'resolver/wikidata') IS NOT TRUE
),
contending_links AS (
    SELECT *,
        CASE WHEN contains(substr(url, 10), '/')
            THEN replace(replace(regexp_extract(url, '(?s)^.{9}[^/]*'), 'https://', ''), 'http://', '')
        END AS host_key
    FROM (
        SELECT o.bib_id, o.field_pos, sub_pos, old_value, coalesce(viaf.url, link) AS url,
            viaf.url IS NOT NULL AS is_rewritten
        FROM old_links o LEFT JOIN offers viaf
            ON o.bib_id = viaf.bib_id AND o.field_pos = viaf.field_pos
            AND viaf.prop = CASE WHEN is_last_placeholder THEN 'p214' END
        UNION ALL BY NAME
        SELECT * FROM offers WHERE prop <> 'p214'
    )
),
ranked_links AS (
    SELECT *, host_key IS NULL OR row_number() OVER rivals = 1 AS is_kept,
        first_value(prop) OVER rivals AS winning_prop, first_value(url) OVER rivals AS winning_url
    FROM contending_links
    WINDOW rivals AS (PARTITION BY bib_id, field_pos, host_key ORDER BY sub_pos NULLS LAST, ord)
)
