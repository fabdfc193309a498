-- uses: typed_games, half_moves
WITH thinks AS (
    SELECT g.id AS game_id, epoch_us(g.start_dt) AS game_start, epoch_us(g.end_dt) AS game_end, h.*,
        coalesce(
            if(round = 1, time_control_seconds * 1000000, lag(reading) OVER (PARTITION BY g.id, side ORDER BY round))
            - reading + time_control_increment_seconds * 1000000, 0) AS think
    FROM typed_games g JOIN half_moves h USING (username, game_url)
    WHERE time_class <> 'daily'
), rounds AS (
    SELECT game_id, round, w, b,
        lead(round) OVER game IS NULL AS is_last,
        CAST(w.game_start + coalesce(
            sum(w.think + b.think) OVER (game ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            if(round <= 1, 0, NULL)) AS BIGINT) AS began
    FROM thinks w JOIN thinks b USING (game_id, round)
    WHERE w.side = 'white' AND b.side = 'black'
    WINDOW game AS (PARTITION BY game_id ORDER BY round)
), returned AS (
    SELECT *,
        if(is_last, w.game_end, began + w.think + b.think) AS ended,
        if(is_last, ended - began - w.think, b.think) AS black_think,
        is_last AND b.clock IS NULL AS imputed,
        CASE WHEN NOT imputed THEN b.reading WHEN black_think = 0 THEN 0
            ELSE lag(b.reading) OVER (PARTITION BY game_id ORDER BY round) - black_think END AS black_left
    FROM rounds
    WHERE w.clock IS NOT NULL
)
SELECT
    md5(game_id || '-' || round) AS id,
    game_id,
    round,
    round = 1 AS flag_first_round,
    is_last AS flag_last_round,
    make_timestamp(began) AS round_start_dt,
    make_timestamp(ended) AS round_end_dt,
    CAST((ended - began) * 0.000001 AS DECIMAL(18,6)) AS round_duration_seconds,
    w.move AS white_move,
    coalesce(b.move, if(is_last, 'TERMINAL', NULL)) AS black_move,
    CAST(w.think * 0.000001 AS DECIMAL(18,6)) AS white_move_duration_seconds,
    CAST(black_think * 0.000001 AS DECIMAL(18,6)) AS black_move_duration_seconds,
    w.clock AS white_clock,
    CASE WHEN NOT imputed THEN b.clock WHEN black_think = 0 THEN '0:00:00.0'
        ELSE CAST(to_microseconds(black_left) AS VARCHAR)[2:] END AS black_clock,
    CAST(w.reading * 0.000001 AS DECIMAL(18,6)) AS white_remaining_seconds,
    CAST(black_left * 0.000001 AS DECIMAL(18,6)) AS black_remaining_seconds
FROM returned
