-- uses: logged_polls, roster_load
WITH feeds AS (
    SELECT username, log_name, max(ingested_at_utc) AS last_poll_at,
        max(ingested_at_utc) FILTER (payload IS NOT NULL) AS last_answer_at
    FROM (
        SELECT username, unnest(['player', 'archives', 'player_stats', 'games_to_move', 'tournaments']) AS log_name
        FROM roster_load WHERE problem IS NULL)
    LEFT JOIN logged_polls USING (username, log_name)
    GROUP BY username, log_name
)
SELECT feeds.*, CAST((epoch_us(newest_at) - epoch_us(last_answer_at)) * 0.000001 AS DECIMAL(18,6)) AS age_seconds,
    CASE WHEN age_seconds <= 604800 THEN 'fresh' WHEN age_seconds IS NOT NULL THEN 'stale'
        WHEN last_poll_at IS NOT NULL THEN 'never_answered' ELSE 'never_polled' END AS status
FROM feeds, (SELECT max(ingested_at_utc) AS newest_at FROM logged_polls)
