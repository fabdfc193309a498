-- uses: typed_games, game_moves, player_current, online_sessions, game_archives
-- The key and the player of every row of the ten models.
SELECT 'typed_games' AS model, id AS key, username FROM typed_games
UNION ALL SELECT 'live_game_moves', id, NULL FROM live_game_moves
UNION ALL SELECT 'daily_game_moves', id, username FROM daily_game_moves
UNION ALL SELECT 'game_moves', id, username FROM game_moves
UNION ALL SELECT 'player_snapshot', id, username FROM player_snapshot
UNION ALL SELECT 'player_current', username, username FROM player_current
UNION ALL SELECT 'snapshot_logins', id, username FROM snapshot_logins
UNION ALL SELECT 'game_activity', id, username FROM game_activity
UNION ALL SELECT 'online_sessions', id, username FROM online_sessions
UNION ALL SELECT 'game_archives', id, username FROM game_archives
