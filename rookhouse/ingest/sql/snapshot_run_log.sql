-- uses: snapshot_ingest
SELECT method, ingested_at_utc, count(username) AS players_seen,
    count(DISTINCT username) FILTER (payload IS NOT NULL) AS players_answered,
    count(DISTINCT username) FILTER (error IS NOT NULL) AS players_failed,
    count(DISTINCT username) FILTER (starts_with(error, 'not_found: ')) AS players_not_found,
    count(DISTINCT username) FILTER (payload IS NULL AND error IS NULL) AS players_silent
FROM (
    SELECT DISTINCT method, make_timestamptz(epoch_us(fetched_at) // 300000000 * 300000000) AS ingested_at_utc
    FROM snapshot_responses
    WHERE method IN ('get_player', 'get_archives', 'get_player_stats', 'get_games_to_move', 'get_tournaments'))
LEFT JOIN snapshot_ingest USING (method, ingested_at_utc)
GROUP BY method, ingested_at_utc
