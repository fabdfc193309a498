-- uses: profile_polls
SELECT DISTINCT username, game_url, p.ingested_at_utc AS polled_at, end_time_utc,
    reported_dt >= (end_time_utc AT TIME ZONE 'UTC') AS seen_after_game
FROM raw_games JOIN profile_polls p USING (username)
WHERE NOT failed AND p.ingested_at_utc BETWEEN end_time_utc AND end_time_utc + INTERVAL 600 SECOND
