-- uses: player_games
WITH ordered AS (
    SELECT username, score, row_number() OVER history AS place, lag(score) OVER history AS previous,
        place - row_number() OVER (PARTITION BY username, score ORDER BY end_dt, game_url) AS island
    FROM player_games
    WHERE score IS NOT NULL AND end_dt IS NOT NULL
    WINDOW history AS (PARTITION BY username ORDER BY end_dt, game_url)
)
SELECT username, count(*) AS games,
    coalesce(max(streak) FILTER (score = 1), 0) AS longest_win_streak,
    coalesce(max(streak) FILTER (score = 0), 0) AS longest_loss_streak,
    arg_max(score, place) AS current_score, arg_max(streak, place) AS current_streak,
    avg(score) FILTER (previous = 1) AS score_after_win, avg(score) FILTER (previous = 0) AS score_after_loss
FROM (SELECT *, count(*) OVER (PARTITION BY username, score, island) AS streak FROM ordered)
GROUP BY username
