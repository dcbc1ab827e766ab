WITH
payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
captures AS (
    SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits, max(page_id) OVER (PARTITION BY payload) AS response
    FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[start:start + 4])::INT] FOR start IN range(1, 160, 5)
    ], '') AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM captures
