-- uses: session_hours
SELECT *, CAST(online_seconds AS DOUBLE) / sum(online_seconds) OVER (PARTITION BY username) AS share
FROM (
    SELECT username, CAST(isodow(hour_start_dt) AS INTEGER) AS weekday, CAST(hour(hour_start_dt) AS INTEGER)
        AS hour_of_day,
        CAST(sum(covered) AS DECIMAL(18,6)) AS online_seconds, count(DISTINCT hour_start_dt) AS active_dates
    FROM session_hours GROUP BY ALL)
