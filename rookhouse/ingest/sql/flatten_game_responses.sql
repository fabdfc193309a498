WITH months AS (
    SELECT seq, username, fetched_at,
        unnest(json_keys(TRY_CAST(body AS JSON), '$.months')) AS month_key,
        unnest(TRY_CAST(body AS JSON) -> '$.months.*') -> '$.games[*]' AS games
    FROM (SELECT DISTINCT * FROM game_responses)
    WHERE error IS NULL
)
SELECT seq, month_key, CAST(place - 1 AS INTEGER) AS game_index, username, fetched_at,
    game ->> '$.url' AS game_url,
    CASE WHEN json_type(game, '$.end_time') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN make_timestamptz(CAST(CAST(game ->> '$.end_time' AS DECIMAL(30,6)) * 1000000 AS BIGINT)) END
            AS end_time_utc,
    coalesce(json_type(game, '$.accuracies') = 'OBJECT', false) AS has_accuracies,
    CAST(game AS VARCHAR) AS payload
FROM (SELECT *, generate_subscripts(games, 1) AS place, unnest(games) AS game FROM months)
