-- uses: active_dates
SELECT activity_date,
    count(DISTINCT username) FILTER (game_date = activity_date) AS active_1d,
    count(DISTINCT username) FILTER (game_date >= activity_date - 6) AS active_7d,
    count(DISTINCT username) AS active_30d,
    count(DISTINCT username) FILTER (first_date = activity_date) AS new_players
FROM (
    SELECT CAST(unnest(generate_series(min(game_date), max(game_date), INTERVAL 1 DAY)) AS DATE) AS activity_date
    FROM active_dates)
LEFT JOIN active_dates ON game_date BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
