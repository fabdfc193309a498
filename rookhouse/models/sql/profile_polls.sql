-- Every row of the profile log with its typed fields.
SELECT username, ingested_at_utc,
    payload IS NULL AS failed,
    coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
    doc ->> '$.player_id' AS player_id,
    doc ->> '$."@id"' AS api_id,
    doc ->> '$.url' AS url,
    doc ->> '$.name' AS name,
    doc ->> '$.avatar' AS avatar,
    doc ->> '$.league' AS league,
    doc ->> '$.status' AS status,
    string_split(doc ->> '$.country', '/')[-1] AS country,
    TRY_CAST(doc ->> '$.is_streamer' AS BOOLEAN) AS is_streamer,
    TRY_CAST(doc ->> '$.verified' AS BOOLEAN) AS verified,
    TRY_CAST(doc ->> '$.followers' AS BIGINT) AS followers,
    make_timestamp(CAST(TRY_CAST(doc ->> '$.joined' AS DECIMAL(30,6)) * 1000000 AS BIGINT)) AS joined_dt,
    make_timestamp(CAST(TRY_CAST(doc ->> '$.last_online' AS DECIMAL(30,6)) * 1000000 AS BIGINT)) AS reported_dt,
    doc ->> '$.streaming_platforms' AS streaming_platforms
FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM raw_player)
