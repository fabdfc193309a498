WITH flagged AS (
    SELECT user_id, ts,
        coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 600 SECOND, true) AS opens
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM flagged
)
SELECT user_id, session_no,
    min(ts) - INTERVAL 60 SECOND AS session_start_dt,
    max(ts) + INTERVAL 60 SECOND AS session_end_dt,
    CAST((epoch_us(session_end_dt) - epoch_us(session_start_dt)) * 0.000001 AS DECIMAL(18,6))
        AS session_duration_seconds,
    count(*) AS event_count
FROM numbered
GROUP BY user_id, session_no
