-- uses: game_documents
WITH fields AS (
    SELECT *,
        end_time_utc AT TIME ZONE 'UTC' AS end_dt,
        doc ->> '$.uuid' AS uuid,
        doc ->> '$.time_control' AS time_control,
        doc -> '$.parsed_pgn.headers' AS headers,
        TRY_CAST(nullif(regexp_extract(
            doc ->> '$.parsed_pgn.headers.StartTime', '^([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?$'), '') AS TIME)
                AS began
    FROM game_documents
)
SELECT
    md5(username || '-' || game_url || '-' || coalesce(uuid, '_dbt_utils_surrogate_key_null_')) AS id,
    end_dt = min(end_dt) OVER player AS flag_first_game,
    end_dt = max(end_dt) OVER player AS flag_latest_game,
    coalesce(
        make_timestamp(CAST(TRY_CAST(doc ->> '$.start_time' AS DECIMAL(30,6)) * 1000000 AS BIGINT)),
        CAST(end_dt AS DATE) - CAST(hour(end_dt) < hour(began) AS INTEGER) + began
    ) AS start_dt,
    end_dt,
    time_control,
    game_url,
    uuid,
    username,
    headers ->> '$.Event' AS event,
    doc ->> '$.time_class' AS time_class,
    doc ->> '$.eco' AS eco,
    doc ->> '$.fen' AS fen,
    doc ->> '$.tcn' AS tcn,
    doc ->> '$.rated' AS rated,
    doc ->> '$.rules' AS rules,
    doc ->> '$.initial_setup' AS initial_setup,
    doc ->> '$.parsed_pgn.result' AS result,
    headers ->> '$.Termination' AS termination,
    headers ->> '$.CurrentPosition' AS final_position,
    headers ->> '$.White' AS white_username,
    headers ->> '$.Black' AS black_username,
    doc ->> '$.tournament' AS tournament_url,
    TRY_CAST(doc ->> '$.accuracies.white' AS DECIMAL(38,25)) AS white_accuracy,
    TRY_CAST(doc ->> '$.accuracies.black' AS DECIMAL(38,25)) AS black_accuracy,
    TRY_CAST(headers ->> '$.WhiteElo' AS BIGINT) AS white_elo,
    TRY_CAST(headers ->> '$.BlackElo' AS BIGINT) AS black_elo,
    ingested_at_utc AT TIME ZONE 'UTC' AS ingested_dt,
    coalesce(
        TRY_CAST(regexp_extract(time_control, '^\d+/(\d+)$', 1) AS BIGINT),
        TRY_CAST(regexp_extract(time_control, '^(\d+)(\+\d+)?$', 1) AS BIGINT)
    ) AS time_control_seconds,
    coalesce(TRY_CAST(regexp_extract(time_control, '^\d+\+(\d+)$', 1) AS BIGINT), 0) AS time_control_increment_seconds
FROM fields
WINDOW player AS (PARTITION BY username)
