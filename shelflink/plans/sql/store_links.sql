SELECT lc_id, arg_min(url, ord) FILTER (prop = 'p214') AS viaf_url,
    (count(url) FILTER (prop <> 'p214'))::INT AS n_offers,
    coalesce(string_agg(url, ' ' ORDER BY ord) FILTER (prop <> 'p214'), '') AS offered_urls
FROM chosen LEFT JOIN source_links USING (row_no)
GROUP BY lc_id
