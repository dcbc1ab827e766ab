SELECT bib_id, field_pos, sub_pos, 'resolver_dropped' AS change_kind, value AS old_value, NULL AS new_value
FROM subfields
WHERE contains(link, 'resolver/wikidata')
UNION ALL
SELECT bib_id, field_pos, sub_pos, 'host_dropped', old_value, NULL
FROM ranked_links
WHERE sub_pos IS NOT NULL AND NOT is_kept
UNION ALL
SELECT bib_id, field_pos, sub_pos,
    CASE WHEN sub_pos IS NULL THEN 'added' WHEN is_rewritten THEN 'viaf_rewritten' ELSE 'prefix_removed' END,
    old_value, url
FROM ranked_links
WHERE is_kept AND url IS DISTINCT FROM old_value
