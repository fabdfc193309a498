-- uses: tracked_deliveries, games_in_range
WITH written AS (
    SELECT username, game_url, player_name, end_time_utc, fetched_at AS ingested_at_utc, has_accuracies,
        if((username, game_url) IN (SELECT username, game_url FROM raw_games), 'replace', 'insert') AS action
    FROM tracked_deliveries
    WHERE game_url <> '' AND (end_time_utc IS NULL
        OR end_time_utc <= fetched_at AND (mark IS NULL OR end_time_utc >= mark - INTERVAL 604799 SECOND))
    QUALIFY row_number() OVER (PARTITION BY username, game_url ORDER BY seq DESC, month_key DESC, game_index DESC) = 1
)
SELECT *, action = 'insert' AND NOT EXISTS (
    SELECT 1 FROM games_in_range r WHERE r.username = w.username AND r.game_url = w.game_url) AS recovered
FROM written w
