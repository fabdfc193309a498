-- uses: game_documents, half_moves
WITH declared(source_table, field, path, form) AS (VALUES
    ('raw_games', 'WhiteElo', '$.parsed_pgn.headers.WhiteElo', 'integer'),
    ('raw_games', 'BlackElo', '$.parsed_pgn.headers.BlackElo', 'integer'),
    ('raw_games', 'accuracies.white', '$.accuracies.white', 'number'),
    ('raw_games', 'accuracies.black', '$.accuracies.black', 'number'),
    ('raw_games', 'start_time', '$.start_time', 'number'),
    ('raw_games', 'clock', NULL, 'clock'),
    ('raw_player', 'followers', '$.followers', 'integer'),
    ('raw_player', 'joined', '$.joined', 'integer'),
    ('raw_player', 'last_online', '$.last_online', 'integer'),
    ('raw_player', 'is_streamer', '$.is_streamer', 'boolean'),
    ('raw_player', 'verified', '$.verified', 'boolean')
), found AS (
    SELECT field, doc ->> path AS text FROM declared JOIN game_documents ON source_table = 'raw_games'
    UNION ALL SELECT field, TRY_CAST(payload AS JSON) ->> path
        FROM declared JOIN raw_player ON source_table = 'raw_player'
    UNION ALL SELECT 'clock', clock FROM half_moves
)
SELECT source_table, field, count(text) AS present_count,
    count(text) FILTER (NOT CASE form
        WHEN 'integer' THEN regexp_full_match(text, '[-+]?\d+') AND TRY_CAST(text AS BIGINT) IS NOT NULL
        WHEN 'number' THEN regexp_full_match(text, '[-+]?\d+(\.\d+)?([eE][-+]?\d+)?')
        WHEN 'boolean' THEN text IN ('true', 'false')
        ELSE regexp_full_match(text, '\d+(:[0-5]\d){2}(\.\d+)?') END) AS bad_count
FROM declared LEFT JOIN found USING (field)
GROUP BY source_table, field
