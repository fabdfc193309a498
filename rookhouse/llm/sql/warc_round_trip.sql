WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex_digest,
           max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       -- Five hexadecimal digits make four letters of base32.
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(hex_digest, 1 + 5 * (place // 4), 5))::INT >> (15 - 5 * (place % 4))) & 31)
           ] FOR place IN range(32)
       ], '') AS payload_digest,
       IF(coalesce(response_id, page_id) IS DISTINCT FROM page_id, 'revisit', 'response') AS record_type,
       IF(record_type = 'revisit', response_id, NULL) AS refers_to
FROM payloads
