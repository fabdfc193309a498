-- uses: games_in_range
SELECT username, game_url, player_name, end_time_utc, ingested_at_utc, payload, error,
    coalesce(json_type(TRY_CAST(payload AS JSON), '$.accuracies') = 'OBJECT', false) AS has_accuracies
FROM (
    SELECT * FROM raw_games
    UNION ALL BY NAME
    SELECT *, fetched_at AS ingested_at_utc FROM games_in_range WHERE game_url <> ''
)
QUALIFY row_number() OVER (
    PARTITION BY username, game_url ORDER BY seq DESC NULLS LAST, month_key DESC, game_index DESC) = 1
