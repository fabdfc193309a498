WITH stripped AS (
    SELECT entry_no,
        nullif(regexp_replace(COLUMNS(* EXCLUDE entry_no), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
    FROM roster
), cleaned AS (
    SELECT * REPLACE (coalesce(lower(online_platform), 'chesscom') AS online_platform) FROM stripped
)
SELECT *, CASE WHEN username IS NULL THEN 'missing_username'
    WHEN online_platform NOT IN ('chesscom', 'lichess') THEN 'invalid_platform' END AS problem
FROM cleaned
