WITH sightings AS (
    SELECT username, ingested_at_utc, unnest(TRY_CAST(payload AS JSON) -> '$.games[*]') AS game FROM raw_games_to_move
), waiting AS (
    SELECT username, game ->> '$.url' AS game_url,
        count(DISTINCT ingested_at_utc) AS polls,
        min(ingested_at_utc) AS first_seen_at,
        max(ingested_at_utc) AS last_seen_at,
        count(DISTINCT game ->> '$.last_activity') AS turns,
        CAST(min(
            nullif(TRY_CAST(game ->> '$.move_by' AS DECIMAL(30,6)), 0) - epoch_us(ingested_at_utc) * 0.000001
        ) AS DECIMAL(18,6)) AS min_seconds_left
    FROM sightings
    WHERE (game ->> '$.url') <> ''
    GROUP BY ALL
)
SELECT waiting.*, end_time_utc AS ended_at FROM waiting LEFT JOIN raw_games USING (username, game_url)
