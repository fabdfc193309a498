-- uses: player_snapshot
SELECT min(id) AS id, username, last_online_dt AS start_dt, last_online_dt AS end_dt
FROM player_snapshot
WHERE last_online_dt IS NOT NULL
GROUP BY username, last_online_dt
