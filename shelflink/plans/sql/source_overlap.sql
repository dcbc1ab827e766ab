WITH covers AS (
    SELECT lc_id, ord, prop, count(*) OVER (PARTITION BY ord) AS n_ids
    FROM chosen SEMI JOIN fields USING (lc_id) JOIN source_links USING (row_no)
)
SELECT a.prop AS prop_a, b.prop AS prop_b, a.n_ids AS n_a, b.n_ids AS n_b, count(*) AS n_both,
    count(*) / (a.n_ids + b.n_ids - count(*)) AS overlap
FROM covers a JOIN covers b ON a.lc_id = b.lc_id AND a.ord < b.ord
GROUP BY a.prop, b.prop, a.n_ids, b.n_ids
