-- uses: snapshot_logins, game_activity
SELECT username, start_dt, end_dt FROM snapshot_logins
UNION ALL
SELECT username, start_dt, end_dt FROM game_activity
