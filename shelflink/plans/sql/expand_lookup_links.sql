SELECT wd, ord, prop, url,
    CASE WHEN contains(substr(url, 10), '/')
        THEN replace(replace(regexp_extract(url, '(?s)^.{9}[^/]*'), 'https://', ''), 'http://', '')
    END AS host_key
FROM source_links JOIN ordered_lookup USING (row_no)
