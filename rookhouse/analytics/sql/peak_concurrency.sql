-- uses: session_hours
SELECT hour_start_dt,
    count(*) FILTER (from_dt <= instant AND instant < until_dt) AS peak_players,
    instant AS peak_dt,
    count(DISTINCT username) AS distinct_players
FROM (SELECT DISTINCT hour_start_dt, from_dt AS instant FROM session_hours) JOIN session_hours USING (hour_start_dt)
GROUP BY hour_start_dt, instant
QUALIFY row_number() OVER (PARTITION BY hour_start_dt ORDER BY peak_players DESC, instant) = 1
