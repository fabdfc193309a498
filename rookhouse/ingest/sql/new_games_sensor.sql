-- uses: games_in_range
SELECT username, count(*) AS new_count, max(end_time_utc) AS max_end,
    'chesscom_games:' || username || ':' || coalesce(
        replace(strftime(max_end AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00', 'unknown'
    ) AS change_key
FROM games_in_range
GROUP BY username
