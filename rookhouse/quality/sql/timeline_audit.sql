-- uses: typed_games, live_game_moves
SELECT g.id AS game_id, username,
    count(round) AS round_count,
    coalesce(max(round), 0) - round_count AS missing_rounds,
    count(*) FILTER (white_move_duration_seconds < 0) + count(*) FILTER (black_move_duration_seconds < 0)
        AS negative_moves,
    CAST((epoch_us(end_dt) - epoch_us(start_dt)) * 0.000001 - sum(round_duration_seconds) AS DECIMAL(18,6))
        AS unexplained_seconds,
    (bool_or(flag_last_round) AND missing_rounds = 0 AND negative_moves = 0 AND unexplained_seconds = 0) IS TRUE
        AS is_sound
FROM typed_games g LEFT JOIN live_game_moves m ON m.game_id = g.id
WHERE time_class <> 'daily'
GROUP BY g.id, username, start_dt, end_dt
