-- What the record of each page says. Five hexadecimal digits of the SHA-1 make four digits of base 32.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ((('0x' || substr(hex, n // 4 * 5 + 1, 5))::BIGINT >> (15 - n % 4 * 5)) & 31)]
        FOR n IN range(32)
    ], '') AS payload_digest,
    IF(page_id IS DISTINCT FROM first_id, 'revisit', 'response') AS record_type,
    IF(page_id IS DISTINCT FROM first_id, first_id, NULL) AS refers_to
FROM payloads
