-- uses: typed_games
WITH live AS (SELECT * FROM typed_games WHERE time_class <> 'daily' AND start_dt < end_dt)
SELECT g.username, g.game_url, g.start_dt, g.end_dt, count(*) AS overlapping_games,
    count(*) FILTER (o.start_dt <= g.start_dt) AS running_at_start
FROM live g
JOIN live o ON o.username = g.username AND o.game_url <> g.game_url AND o.start_dt < g.end_dt AND g.start_dt < o.end_dt
GROUP BY g.username, g.game_url, g.start_dt, g.end_dt
