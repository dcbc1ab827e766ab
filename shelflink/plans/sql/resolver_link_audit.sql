WITH requests AS (
    SELECT bib_id, unnest(regexp_extract(value, '(?s)resolver/wikidata/([^/]*)/?(.*)', ['scheme', 'number']))
    FROM subfields
    WHERE code = '0' AND contains(value, 'resolver/wikidata/')
),
known AS (
    SELECT DISTINCT unnest(['lc', 'oclc', 'isbn']) AS scheme, unnest([p244, p243, replace(p212, '-', '')]) AS number
    FROM id_lookup
)
SELECT r.scheme, count(*) AS n_links, count(DISTINCT r.number) AS n_numbers, count(k.number) AS n_resolved,
    count(DISTINCT bib_id) FILTER (k.number IS NULL) AS n_records_dead
FROM requests r LEFT JOIN known k ON r.scheme = k.scheme AND r.number = nullif(k.number, '')
GROUP BY ALL
