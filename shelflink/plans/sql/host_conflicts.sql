SELECT prop, coalesce(winning_prop, 'existing') AS lost_to, count(*) AS n_lost,
    count(*) FILTER (url <> winning_url) AS n_different, count(DISTINCT lc_id) AS n_ids
FROM ranked_links JOIN fields USING (bib_id, field_pos)
WHERE prop IS NOT NULL AND NOT is_kept
GROUP BY ALL
