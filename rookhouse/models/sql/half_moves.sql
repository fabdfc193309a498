-- uses: game_documents
-- Both sides of every round of every stored game, with a readable clock in microseconds.
WITH rounds AS (
    SELECT username, game_url,
        unnest(json_keys(doc, '$.parsed_pgn.moves')) AS round_key,
        unnest(json_extract(doc, '$.parsed_pgn.moves.*')) AS played
    FROM game_documents
), sides AS (
    SELECT username, game_url, TRY_CAST(round_key AS INTEGER) AS round,
        unnest(['white', 'black']) AS side,
        unnest([played ->> '$.white.move', played ->> '$.black.move']) AS move,
        unnest([played ->> '$.white.clock', played ->> '$.black.clock']) AS clock
    FROM rounds
)
SELECT *,
    CASE WHEN regexp_full_match(clock, '\d+:[0-5]\d:[0-5]\d(\.\d+)?')
        THEN epoch_us(TRY_CAST(clock AS INTERVAL)) END AS reading
FROM sides
WHERE round IS NOT NULL
