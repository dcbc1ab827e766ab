SELECT DISTINCT wd, prop, raw_value,
    CASE WHEN regexp_matches(raw_value, '^https?://') THEN 'is_url'
        WHEN regexp_matches(raw_value, '^ | $') THEN 'padded'
        WHEN regexp_matches(raw_value, '[\x00-\x1f"\\<>#?%]') THEN 'unsafe_character'
    END AS fault,
    url
FROM source_links JOIN ordered_lookup USING (row_no)
WHERE fault IS NOT NULL
