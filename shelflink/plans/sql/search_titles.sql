WITH
postings AS (
    -- include build_search_index
),
searches AS (
    SELECT bib_id AS search_id FROM bib_records WHERE bib_id % 20 = 0
),
needs AS (
    SELECT *, count(*) OVER (PARTITION BY search_id) AS n_terms
    FROM (
        SELECT DISTINCT bib_id AS search_id,
            unnest(regexp_extract_all(lower(nfc_normalize(value)), '[\pL\pM\pN]+')) AS term
        FROM subfields
        WHERE tag = '245' AND code = 'a' AND bib_id IN (FROM searches)
    )
),
hits AS (
    SELECT search_id, bib_id, sum(round(1e6 * ln(1 + 2 * n_own + n_linked) / ln(1 + n_records))) AS points
    FROM needs JOIN postings USING (term)
    GROUP BY search_id, bib_id
    HAVING count(*) = max(n_terms)
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY points DESC, bib_id)::INT AS rank_no,
        count(*) OVER (PARTITION BY search_id) AS n_hits
    FROM hits
    QUALIFY rank_no <= 10
)
SELECT search_id, rank_no, bib_id, points / 1e6 AS score, coalesce(n_hits, 0) AS n_hits
FROM searches LEFT JOIN best USING (search_id)
