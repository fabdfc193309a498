-- uses: typed_games
SELECT username, avg(ln(time_control_seconds)) AS log_base,
    avg(epoch(end_dt - start_dt) / time_control_seconds) AS clock_use,
    avg(len(json_keys(doc, '$.parsed_pgn.moves'))) AS mean_rounds
FROM typed_games JOIN game_documents USING (username, game_url)
WHERE time_class <> 'daily' AND time_control_seconds > 0 AND start_dt < end_dt
    AND len(json_keys(doc, '$.parsed_pgn.moves')) > 0
GROUP BY username
HAVING count(*) >= 5
