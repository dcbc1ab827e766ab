WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY lc_id) AS n_records
    FROM (SELECT DISTINCT bib_id, lc_id FROM fields WHERE lc_id IS NOT NULL)
)
SELECT a.lc_id, (row_number() OVER (PARTITION BY a.lc_id ORDER BY count(*) DESC, b.lc_id))::INT AS rank_no,
    b.lc_id AS related_id, count(*) AS n_shared, count(*) / (a.n_records + b.n_records - count(*)) AS similarity
FROM uses a JOIN uses b ON a.bib_id = b.bib_id AND a.lc_id <> b.lc_id
GROUP BY a.lc_id, b.lc_id, a.n_records, b.n_records
HAVING count(*) >= 2
QUALIFY rank_no <= 5
