-- uses: game_documents
WITH timed AS (
    SELECT *, trunc(TRY_CAST(
        doc ->> if((doc ->> '$.start_time') IS NULL OR TRY_CAST(doc ->> '$.start_time' AS DOUBLE) = 0,
            '$.end_time', '$.start_time') AS DOUBLE)) AS seconds
    FROM game_documents
)
SELECT username, game_url,
    strftime(make_timestamp(CAST(seconds AS BIGINT) * 1000000), '%Y-%m-%dT%H:%M:%S+00:00') AS latest_time_utc,
    doc ->> '$.white.username' AS white_username,
    TRY_CAST(doc ->> '$.white.rating' AS BIGINT) AS white_rating,
    doc ->> '$.white.result' AS white_result,
    doc ->> '$.black.username' AS black_username,
    TRY_CAST(doc ->> '$.black.rating' AS BIGINT) AS black_rating,
    doc ->> '$.black.result' AS black_result
FROM timed
WHERE seconds > 0
QUALIFY row_number() OVER (PARTITION BY username ORDER BY seconds DESC, game_url) = 1
