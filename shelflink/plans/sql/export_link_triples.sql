WITH shown AS (SELECT * FROM fields WHERE lc_id IS NOT NULL AND suppressed IS NOT TRUE)
SELECT 'urn:bib:' || bib_id AS triple_subject,
    CASE WHEN tag LIKE '6%' THEN 'about' ELSE 'related' END AS triple_predicate,
    'urn:lc:' || lc_id AS triple_object
FROM shown
UNION
SELECT 'urn:lc:' || lc_id, 'sameAs', url
FROM shown JOIN ranked_links USING (bib_id, field_pos)
WHERE is_kept AND regexp_matches(url, '^https?://')
