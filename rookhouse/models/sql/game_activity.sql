-- uses: typed_games, daily_game_moves
WITH points AS (
    SELECT m.id, m.username, unnest([
        if(m.username = white_username, round_start_dt, NULL),
        if(m.username = black_username AND black_move <> 'TERMINATION', round_end_dt, NULL)]) AS moved_dt
    FROM daily_game_moves m JOIN typed_games g ON g.id = m.game_id
)
SELECT DISTINCT * FROM (
    SELECT id, username, start_dt, end_dt FROM typed_games WHERE time_class <> 'daily'
    UNION ALL
    SELECT id, username, moved_dt, moved_dt FROM points
)
WHERE start_dt IS NOT NULL AND end_dt IS NOT NULL
