-- uses: tracked_deliveries
WITH marked AS (
    SELECT *, greatest(mark, (
        SELECT max(end_time_utc) FROM tracked_deliveries e
        WHERE e.username = d.username AND e.seq < d.seq AND e.game_url <> '' AND e.end_time_utc <= e.fetched_at
    )) AS own_mark
    FROM tracked_deliveries d
)
SELECT username, game_url, player_name, end_time_utc, ingested_at_utc, payload, error,
    coalesce(json_type(TRY_CAST(payload AS JSON), '$.accuracies') = 'OBJECT', false) AS has_accuracies
FROM (
    SELECT * FROM raw_games
    UNION ALL BY NAME
    SELECT *, fetched_at AS ingested_at_utc FROM marked
    WHERE game_url <> '' AND (end_time_utc IS NULL
        OR end_time_utc <= fetched_at AND (own_mark IS NULL OR end_time_utc >= own_mark + INTERVAL 1 SECOND))
)
QUALIFY row_number() OVER (
    PARTITION BY username, game_url ORDER BY seq DESC NULLS LAST, month_key DESC, game_index DESC) = 1
