-- uses: roster_load, classify_responses
WITH slotted AS (
    SELECT *, make_timestamptz(epoch_us(fetched_at) // 300000000 * 300000000) AS ingested_at_utc
    FROM classify_responses
    WHERE method IN ('get_player', 'get_archives', 'get_player_stats', 'get_games_to_move', 'get_tournaments')
    QUALIFY seq = max(seq) OVER (PARTITION BY method, ingested_at_utc, username)
)
SELECT method, username, ingested_at_utc, payload, error
FROM (SELECT DISTINCT method, ingested_at_utc FROM slotted)
JOIN roster_load ON problem IS NULL
LEFT JOIN slotted USING (method, ingested_at_utc, username)
