WITH
spelled AS (SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents),
windows AS (
    SELECT doc_id, unnest([
        {place: place, ahead: content[place:place + 49]} FOR place IN generate_series(1, octet_length(content))
    ], recursive := true)
    FROM spelled
),
judged AS (SELECT *, octet_length(ahead) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS later FROM windows),
bytes AS (
    SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM bytes
)
SELECT
    doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(ahead[1:1]), '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM spelled LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
