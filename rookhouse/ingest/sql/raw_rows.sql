-- Every row of the six raw tables.
SELECT 'games' AS table_name, username, ingested_at_utc, payload FROM raw_games
UNION ALL SELECT 'player', username, ingested_at_utc, payload FROM raw_player
UNION ALL SELECT 'archives', username, ingested_at_utc, payload FROM raw_archives
UNION ALL SELECT 'player_stats', username, ingested_at_utc, payload FROM raw_player_stats
UNION ALL SELECT 'games_to_move', username, ingested_at_utc, payload FROM raw_games_to_move
UNION ALL SELECT 'tournaments', username, ingested_at_utc, payload FROM raw_tournaments
