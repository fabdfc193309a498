-- uses: classify_responses
SELECT c.method[5:] AS log_name, c.method, c.username, c.fetched_at AS ingested_at_utc, c.payload, c.error
FROM snapshot_responses JOIN classify_responses c USING (seq)
WHERE c.method IN ('get_player', 'get_archives', 'get_player_stats', 'get_games_to_move', 'get_tournaments')
