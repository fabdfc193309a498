-- uses: roster_load, flatten_game_responses
-- Delivered games of tracked players, with the player's name and stored mark.
SELECT *
FROM flatten_game_responses
JOIN (
    SELECT username, last(player_name ORDER BY entry_no) AS player_name
    FROM roster_load WHERE problem IS NULL GROUP BY username
) USING (username)
LEFT JOIN (SELECT username, max(end_time_utc) AS mark FROM raw_games GROUP BY username) USING (username)
