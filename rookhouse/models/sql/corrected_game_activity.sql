-- uses: typed_games, daily_game_moves
WITH points AS (
    SELECT m.id, unnest(['white', 'black']) AS kind, m.username, unnest([
        if(lower(m.username) = lower(white_username), round_start_dt, NULL),
        if(lower(m.username) = lower(black_username) AND black_move <> 'TERMINAL', round_end_dt, NULL)]) AS moved_dt
    FROM daily_game_moves m JOIN typed_games g ON g.id = m.game_id
)
SELECT DISTINCT * FROM (
    SELECT id, 'live' AS kind, username, start_dt, end_dt FROM typed_games WHERE time_class <> 'daily'
    UNION ALL
    SELECT id, kind, username, moved_dt, moved_dt FROM points
)
WHERE start_dt IS NOT NULL AND end_dt IS NOT NULL
