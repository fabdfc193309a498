-- uses: typed_games, profile_polls
WITH intervals AS (
    SELECT username, start_dt, end_dt, true AS is_game FROM typed_games
        WHERE time_class <> 'daily' AND end_dt >= start_dt
    UNION ALL
    SELECT username, reported_dt, reported_dt, false FROM profile_polls WHERE reported_dt IS NOT NULL
), flagged AS (
    SELECT *, coalesce(start_dt > max(end_dt) OVER earlier + INTERVAL 600 SECOND, true) AS opens
    FROM intervals
    WINDOW earlier AS (PARTITION BY username ORDER BY start_dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT username, min(start_dt) - INTERVAL 60 SECOND AS session_start_dt,
    max(end_dt) + INTERVAL 60 SECOND AS session_end_dt, count(*) FILTER (is_game) AS games
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY username ORDER BY start_dt) AS number FROM flagged)
GROUP BY username, number
