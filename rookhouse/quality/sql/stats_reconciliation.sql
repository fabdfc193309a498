-- uses: typed_games
WITH tallies AS (
    SELECT *, wins + losses + draws AS tally
    FROM (WITH raw_player_stats AS (SELECT * FROM tally_polls) SELECT * FROM @typed_player_stats)
    WHERE tally IS NOT NULL
), drops AS (
    SELECT *, tally < lag(tally) OVER (PARTITION BY username, time_class ORDER BY ingested_dt) AS dropped FROM tallies
), periods AS (
    SELECT username, time_class, min(ingested_dt) AS from_dt, max(ingested_dt) AS until_dt,
        arg_max(tally, ingested_dt) - arg_min(tally, ingested_dt) AS reported_games
    FROM (
        SELECT *, count(*) FILTER (dropped) OVER (PARTITION BY username, time_class ORDER BY ingested_dt) AS period
        FROM drops)
    GROUP BY username, time_class, period
    HAVING count(*) > 1
)
SELECT periods.*, count(*) FILTER (end_dt > from_dt AND end_dt <= until_dt) AS stored_games,
    reported_games - stored_games AS missing_games,
    greatest(missing_games - count(*) FILTER (end_dt > from_dt - INTERVAL 1 HOUR AND end_dt <= from_dt), 0)
        AS skipped_games
FROM periods LEFT JOIN typed_games USING (username, time_class)
GROUP BY periods.username, periods.time_class, from_dt, until_dt, reported_games
