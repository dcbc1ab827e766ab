SELECT s.prop, s.source_label, count(bib_id) AS n_offered, count(*) FILTER (is_kept) AS n_kept,
    count(DISTINCT bib_id) FILTER (is_kept) AS n_records
FROM link_sources s LEFT JOIN ranked_links USING (ord)
WHERE s.prop <> 'p214'
GROUP BY s.ord, s.prop, s.source_label
