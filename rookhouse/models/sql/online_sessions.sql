-- uses: online_intervals
WITH openers AS (
    SELECT username, start_dt FROM online_intervals
    QUALIFY coalesce(
        start_dt > lag(end_dt) OVER (PARTITION BY username ORDER BY start_dt, end_dt) + INTERVAL 600 SECOND, true)
), numbered AS (
    SELECT *, (SELECT count(*) FROM openers o WHERE o.username = i.username AND o.start_dt <= i.start_dt) AS number
    FROM online_intervals i
)
SELECT md5(username || '-' || number) AS id, username, CAST(number AS VARCHAR) AS session_id,
    min(start_dt) - INTERVAL 60 SECOND AS session_start_dt,
    max(end_dt) + INTERVAL 60 SECOND AS session_end_dt,
    CAST((epoch_us(session_end_dt) - epoch_us(session_start_dt)) * 0.000001 AS DECIMAL(18,6))
        AS session_duration_seconds
FROM numbered
GROUP BY username, number
