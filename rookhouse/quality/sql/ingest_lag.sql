WITH days AS (
    SELECT CAST(end_time_utc AT TIME ZONE 'UTC' AS DATE) AS end_date,
        list_sort(list(CAST((epoch_us(ingested_at_utc) - epoch_us(end_time_utc)) * 0.000001 AS DECIMAL(18,6)))) AS lags
    FROM raw_games WHERE end_time_utc IS NOT NULL GROUP BY end_date
)
SELECT end_date, len(lags) AS games, len([lag FOR lag IN lags IF lag > 300]) AS late_games,
    lags[(games * 50 + 99) // 100] AS p50_seconds, lags[(games * 95 + 99) // 100] AS p95_seconds,
    lags[-1] AS max_seconds
FROM days
