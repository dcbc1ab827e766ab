WITH
published AS (
    SELECT bib_id, regexp_extract(list_filter(controlfields, lambda c: c.tag = '005')[1].value, '^[0-9]{8}') AS digits,
        CASE WHEN digits NOT LIKE '0000%' THEN try_strptime(digits, '%Y%m%d')::DATE END AS last_modified
    FROM bib_records
    WHERE suppressed IS NOT TRUE AND bib_id IN (SELECT bib_id FROM holdings WHERE kind IN ('physical', 'electronic'))
),
pages AS (
    SELECT 'https://catalog.example/title/' || bib_id AS page_url, last_modified FROM published
    UNION ALL
    SELECT 'https://catalog.example/authority/' || url_encode(lc_id), max(last_modified)
    FROM headings JOIN published USING (bib_id)
    WHERE lc_id IS NOT NULL
    GROUP BY lc_id
),
entries AS (
    SELECT *, '<lastmod>' || last_modified || '</lastmod>' AS dated,
        strlen(concat('<url><loc>', page_url, '</loc>', dated, E'</url>\n')) AS n_bytes
    FROM pages
),
placed AS (
    SELECT *, row_number() OVER (ORDER BY page_url) - 1 AS pages_before,
        (sum(n_bytes) OVER (ORDER BY page_url) - n_bytes)::BIGINT AS bytes_before,
        50000000 + 1 - max(n_bytes) OVER () - strlen(E'<?xml version="1.0" encoding="UTF-8"?>\n')
            - strlen(E'<urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9">\n</urlset>\n') AS room
    FROM entries
)
SELECT page_url, last_modified, printf('sitemap_%06d.xml', pages_before // 50000 + bytes_before // room) AS file_name
FROM placed
