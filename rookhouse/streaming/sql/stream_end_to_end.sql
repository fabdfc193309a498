-- uses: stream_games, stream_snapshots
WITH player_log AS (
    SELECT * FROM raw_player UNION ALL SELECT * EXCLUDE (log_name) FROM stream_snapshots WHERE log_name = 'player'
)
SELECT * FROM (
    WITH raw_games AS (SELECT * FROM stream_games), raw_player AS (SELECT * FROM player_log)
    SELECT username, count(stored) AS stored_games, count(round) AS rounds,
        CAST(coalesce(sum(round_duration_seconds), 0) AS DECIMAL(38,6)) AS round_seconds,
        count(session_start_dt) AS sessions,
        CAST(coalesce(sum((epoch_us(session_end_dt) - epoch_us(session_start_dt)) * 0.000001), 0) AS DECIMAL(38,6))
            AS online_seconds,
        CAST(coalesce(sum(games), 0) AS BIGINT) AS session_games, count(login_dt) AS logins,
        count(DISTINCT game_url) AS matched_games, max(last_poll_at) AS last_poll_at, max(profile_at) AS profile_at
    FROM (
        SELECT username, true AS stored FROM raw_games
        UNION ALL BY NAME SELECT * FROM @stream_game_moves
        UNION ALL BY NAME SELECT * FROM @stream_sessions
        UNION ALL BY NAME SELECT * FROM @stream_logins
        UNION ALL BY NAME SELECT * FROM @stream_game_confirmation
        UNION ALL BY NAME SELECT * FROM @stream_player_current
    )
    GROUP BY username
)
