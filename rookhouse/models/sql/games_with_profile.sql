-- uses: profile_polls
SELECT g.username, game_url, end_time_utc, p.ingested_at_utc AS profile_at, league, status, followers,
    CAST((epoch_us(end_time_utc) - epoch_us(p.ingested_at_utc)) * 0.000001 AS DECIMAL(18,6)) AS age_seconds
FROM raw_games g
LEFT JOIN profile_polls p ON p.username = g.username AND p.is_object AND p.ingested_at_utc <= g.end_time_utc
QUALIFY row_number() OVER (PARTITION BY g.username, game_url ORDER BY p.ingested_at_utc DESC) = 1
