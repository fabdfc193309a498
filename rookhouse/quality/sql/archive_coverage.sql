-- uses: game_archives_last_success
WITH listed AS (
    SELECT DISTINCT username, archive_month, true AS is_listed FROM game_archives_last_success
    WHERE archive_month IS NOT NULL
), kept AS (
    SELECT username, CAST(date_trunc('month', end_time_utc AT TIME ZONE 'UTC') AS DATE) AS archive_month, count(*) AS n
    FROM raw_games WHERE end_time_utc IS NOT NULL GROUP BY ALL
)
SELECT username, archive_month, coalesce(n, 0) AS stored_games,
    CASE WHEN n IS NULL THEN 'missing' WHEN is_listed THEN 'covered' ELSE 'unlisted' END AS status
FROM listed FULL JOIN kept USING (username, archive_month)
