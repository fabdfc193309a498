-- uses: online_intervals
WITH gaps AS (
    SELECT unnest([120, 300, 600, 1800, 3600]) AS gap_seconds
), flagged AS (
    SELECT *, coalesce(start_dt > max(end_dt) OVER earlier + to_seconds(gap_seconds), true) AS opens
    FROM online_intervals JOIN gaps ON end_dt >= start_dt
    WINDOW earlier AS (
        PARTITION BY gap_seconds, username ORDER BY start_dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), lengths AS (
    SELECT gap_seconds, CAST((epoch_us(max(end_dt)) - epoch_us(min(start_dt))) * 0.000001 + 120 AS DECIMAL(18,6))
        AS length
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY gap_seconds, username ORDER BY start_dt) AS n
        FROM flagged)
    GROUP BY gap_seconds, username, n
)
SELECT gap_seconds, count(length) AS sessions, count(*) FILTER (length = 120) AS point_sessions,
    CAST(sum(length) AS DECIMAL(28,6)) AS total_seconds,
    list(length ORDER BY length)[(sessions + 1) // 2] AS median_seconds, max(length) AS longest_seconds
FROM gaps LEFT JOIN lengths USING (gap_seconds)
GROUP BY gap_seconds
