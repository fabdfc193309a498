-- uses: player_snapshot
SELECT * EXCLUDE (id, flag_latest_snapshot) FROM player_snapshot WHERE flag_latest_snapshot
