-- uses: daily_game_moves, live_game_moves
SELECT * FROM daily_game_moves UNION ALL BY NAME SELECT * FROM live_game_moves
