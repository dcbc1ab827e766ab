SELECT ['both', 'collection', 'tag', 'total'][grouping(collection_code, tag) + 1] AS grain, collection_code, tag,
    count(*) AS n_fields, count(lc_id) AS n_with_id, count(wd) AS n_matched, count(DISTINCT lc_id) AS n_ids,
    count(wd) / nullif(count(lc_id), 0) AS match_rate
FROM headings LEFT JOIN chosen USING (lc_id)
GROUP BY CUBE (collection_code, tag)
