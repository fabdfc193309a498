-- uses: merged_sessions, player_games
SELECT s.username, session_id, count(game_url) AS games,
    count(*) FILTER (score = 1) AS wins, count(*) FILTER (score = 0.5) AS draws, count(*) FILTER (score = 0) AS losses,
    count(DISTINCT opponent) AS opponents, last(score ORDER BY end_dt, game_url) AS last_score
FROM merged_sessions s
LEFT JOIN player_games g
    ON g.username = s.username AND time_class <> 'daily' AND end_dt BETWEEN session_start_dt AND session_end_dt
GROUP BY s.username, session_id
