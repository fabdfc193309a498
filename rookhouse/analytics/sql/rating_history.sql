-- uses: player_games
WITH rated AS (
    SELECT *, CAST(end_dt AS DATE) AS game_date FROM player_games
    WHERE time_class IS NOT NULL AND end_dt IS NOT NULL AND rating IS NOT NULL
), calendar AS (
    SELECT username, time_class,
        CAST(unnest(generate_series(min(game_date), max(game_date), INTERVAL 1 DAY)) AS DATE) AS rating_date
    FROM rated GROUP BY username, time_class
), days AS (
    SELECT username, time_class, rating_date, count(*) FILTER (game_date = rating_date) AS games,
        last(rating ORDER BY end_dt, game_url) AS close_rating,
        min(rating) FILTER (game_date = rating_date) AS low_rating,
        max(rating) FILTER (game_date = rating_date) AS high_rating
    FROM calendar JOIN rated USING (username, time_class)
    WHERE game_date <= rating_date
    GROUP BY username, time_class, rating_date
)
SELECT *, close_rating - lag(close_rating) OVER (PARTITION BY username, time_class ORDER BY rating_date)
    AS rating_change
FROM days
