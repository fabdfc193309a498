-- uses: typed_games, game_moves
SELECT m.* REPLACE (g.username AS username) FROM game_moves m JOIN typed_games g ON g.id = m.game_id
