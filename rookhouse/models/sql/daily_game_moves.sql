-- uses: typed_games, half_moves
WITH rounds AS (
    SELECT g.id AS game_id, username, round, w, b, time_control_seconds * 1000000 AS allowed,
        coalesce(b.reading, 0) AS black_think,
        w.reading + coalesce(b.reading, 0) AS length,
        row_number() OVER backwards = 1 AS is_last,
        CAST(epoch_us(end_dt) - sum(w.reading + coalesce(b.reading, 0)) OVER backwards AS BIGINT) AS began
    FROM typed_games g
    JOIN half_moves w USING (username, game_url)
    JOIN half_moves b USING (username, game_url, round)
    WHERE time_class = 'daily' AND w.side = 'white' AND b.side = 'black' AND w.clock IS NOT NULL
    WINDOW backwards AS (PARTITION BY g.id ORDER BY round DESC)
)
SELECT
    md5(game_id || '-' || round) AS id,
    game_id,
    username,
    round,
    w.clock AS white_clock,
    coalesce(b.clock, if(is_last, '0:00:00.0', NULL)) AS black_clock,
    w.move AS white_move,
    coalesce(b.move, if(is_last, 'TERMINAL', NULL)) AS black_move,
    make_timestamp(began) AS round_start_dt,
    make_timestamp(began + length) AS round_end_dt,
    round = 1 AS flag_first_round,
    is_last AS flag_last_round,
    CAST((allowed - w.reading) * 0.000001 AS DECIMAL(18,6)) AS white_remaining_seconds,
    CAST((allowed - black_think) * 0.000001 AS DECIMAL(18,6)) AS black_remaining_seconds,
    CAST(w.reading * 0.000001 AS DECIMAL(18,6)) AS white_move_duration_seconds,
    CAST(black_think * 0.000001 AS DECIMAL(18,6)) AS black_move_duration_seconds,
    CAST(length * 0.000001 AS DECIMAL(18,6)) AS round_duration_seconds
FROM rounds
