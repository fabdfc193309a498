-- uses: merged_sessions
-- Merged sessions cut at every clock hour.
SELECT username, session_id, hour_start_dt,
    greatest(session_start_dt, hour_start_dt) AS from_dt,
    least(session_end_dt, hour_start_dt + INTERVAL 1 HOUR) AS until_dt,
    CAST((epoch_us(until_dt) - epoch_us(from_dt)) * 0.000001 AS DECIMAL(18,6)) AS covered
FROM (
    SELECT *, unnest(range(date_trunc('hour', session_start_dt), session_end_dt, INTERVAL 1 HOUR)) AS hour_start_dt
    FROM merged_sessions)
