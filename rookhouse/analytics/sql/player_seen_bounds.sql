-- uses: profile_polls
SELECT *, least(joined_dt, last_reported_dt, first_game_dt, last_game_dt) AS first_seen_dt,
    greatest(joined_dt, last_reported_dt, first_game_dt, last_game_dt) AS last_seen_dt
FROM (SELECT username, min(joined_dt) AS joined_dt, max(reported_dt) AS last_reported_dt
    FROM profile_polls GROUP BY ALL)
FULL JOIN (
    SELECT username, min(end_time_utc) AT TIME ZONE 'UTC' AS first_game_dt,
        max(end_time_utc) AT TIME ZONE 'UTC' AS last_game_dt
    FROM raw_games GROUP BY username
) USING (username)
