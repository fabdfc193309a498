-- uses: player_games
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY username ORDER BY end_dt, game_url) AS place,
        place - row_number() OVER (PARTITION BY username, opponent ORDER BY end_dt, game_url) AS island
    FROM player_games
    WHERE score IS NOT NULL AND end_dt IS NOT NULL
)
SELECT username, arg_max(game_url, place) AS last_game_url, opponent, min(end_dt) AS first_end_dt,
    max(end_dt) AS last_end_dt, count(*) AS games, sum(score) AS points, arg_max(score, place) AS last_score
FROM islands
WHERE opponent IS NOT NULL
GROUP BY username, opponent, island
HAVING games > 1
