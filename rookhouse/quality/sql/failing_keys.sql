-- uses: typed_games
SELECT check_name, username, ingested_at_utc, game_url, uuid, count(*) AS row_count
FROM (
    SELECT 'raw_player_unique' AS check_name, username, ingested_at_utc FROM raw_player
    UNION ALL BY NAME SELECT 'raw_archives_unique' AS check_name, username, ingested_at_utc FROM raw_archives
    UNION ALL BY NAME SELECT 'game_unique' AS check_name, uuid FROM typed_games WHERE uuid IS NOT NULL
    UNION ALL BY NAME SELECT 'start_not_null' AS check_name, username, game_url FROM typed_games WHERE start_dt IS NULL
    UNION ALL BY NAME SELECT 'end_not_null' AS check_name, username, game_url FROM typed_games WHERE end_dt IS NULL
    UNION ALL BY NAME SELECT 'uuid_not_null' AS check_name, username, game_url FROM typed_games WHERE uuid IS NULL
)
GROUP BY ALL
HAVING row_count > 1 OR check_name LIKE '%not_null'
