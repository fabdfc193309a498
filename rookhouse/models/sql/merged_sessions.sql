-- uses: online_intervals
WITH flagged AS (
    SELECT *, coalesce(start_dt > max(end_dt) OVER earlier + INTERVAL 600 SECOND, true) AS opens
    FROM online_intervals
    WHERE end_dt >= start_dt
    WINDOW earlier AS (PARTITION BY username ORDER BY start_dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY username ORDER BY start_dt) AS number FROM flagged
)
SELECT md5(username || '-' || number) AS id, username, CAST(number AS VARCHAR) AS session_id,
    min(start_dt) - INTERVAL 60 SECOND AS session_start_dt,
    max(end_dt) + INTERVAL 60 SECOND AS session_end_dt,
    CAST((epoch_us(session_end_dt) - epoch_us(session_start_dt)) * 0.000001 AS DECIMAL(18,6))
        AS session_duration_seconds
FROM numbered
GROUP BY username, number
