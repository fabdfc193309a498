-- uses: session_hours
SELECT username, activity_date, CAST(sum(piece) AS DECIMAL(18,6)) AS online_seconds, count(*) AS sessions,
    CAST(max(piece) AS DECIMAL(18,6)) AS longest_seconds
FROM (
    SELECT username, session_id, CAST(hour_start_dt AS DATE) AS activity_date, sum(covered) AS piece
    FROM session_hours GROUP BY ALL)
GROUP BY username, activity_date
