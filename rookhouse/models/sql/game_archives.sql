-- uses: game_archives_last_success
SELECT * FROM game_archives_last_success
WHERE username NOT IN (SELECT username FROM raw_archives WHERE payload IS NULL)
