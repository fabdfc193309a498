-- uses: stream_game_moves
SELECT game_url, m.* FROM stream_game_moves m JOIN typed_games g ON g.id = m.game_id
