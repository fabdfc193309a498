-- Every poll of the five logs, once.
SELECT 'player' AS log_name, * FROM raw_player
UNION SELECT 'archives', * FROM raw_archives
UNION SELECT 'player_stats', * FROM raw_player_stats
UNION SELECT 'games_to_move', * FROM raw_games_to_move
UNION SELECT 'tournaments', * FROM raw_tournaments
