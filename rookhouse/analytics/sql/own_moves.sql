-- uses: player_games, live_game_moves
-- The moves that the tracked player made in live games.
SELECT p.username, p.game_url, p.time_class, score, time_control_seconds, round,
    if(colour = 'white', white_move, black_move) AS move,
    if(colour = 'white', white_move_duration_seconds, black_move_duration_seconds) AS think_seconds,
    if(colour = 'white', white_remaining_seconds, black_remaining_seconds) AS seconds_left
FROM player_games p JOIN typed_games g USING (username, game_url) JOIN live_game_moves m ON m.game_id = g.id
WHERE move <> 'TERMINAL'
