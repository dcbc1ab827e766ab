WITH misses AS (
    SELECT collection_code, lc_id, count(DISTINCT bib_id) AS n_records, count(*) AS n_fields
    FROM fields ANTI JOIN chosen USING (lc_id)
    WHERE lc_id IS NOT NULL
    GROUP BY ALL
)
SELECT collection_code,
    (row_number() OVER (PARTITION BY collection_code ORDER BY n_records DESC, lc_id))::INT AS rank_no,
    lc_id, heading, n_records, n_fields
FROM misses LEFT JOIN authority_headings USING (lc_id)
QUALIFY rank_no <= 10
