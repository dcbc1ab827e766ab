SELECT host_key, count(*) AS n_links, count(DISTINCT bib_id) AS n_records, count(ord) AS n_new
FROM ranked_links
WHERE is_kept AND host_key IS NOT NULL
GROUP BY ALL
