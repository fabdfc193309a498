-- The UTC dates on which each player finished a game, and the first of them.
SELECT *, min(game_date) OVER (PARTITION BY username) AS first_date
FROM (
    SELECT DISTINCT username, CAST(end_time_utc AT TIME ZONE 'UTC' AS DATE) AS game_date
    FROM raw_games WHERE end_time_utc IS NOT NULL)
