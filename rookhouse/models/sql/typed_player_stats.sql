WITH classes AS (
    SELECT *, unnest(['bullet', 'blitz', 'rapid', 'daily']) AS time_class FROM (SELECT DISTINCT * FROM raw_player_stats)
), members AS (
    SELECT *, TRY_CAST(payload AS JSON) -> ('$.' || time_class) AS stats FROM classes
)
SELECT username, ingested_at_utc AT TIME ZONE 'UTC' AS ingested_dt, time_class,
    TRY_CAST(stats ->> '$.last.rating' AS BIGINT) AS rating,
    TRY_CAST(stats ->> '$.last.rd' AS BIGINT) AS rating_deviation,
    make_timestamp(CAST(TRY_CAST(stats ->> '$.last.date' AS DECIMAL(30,6)) * 1000000 AS BIGINT)) AS rated_dt,
    TRY_CAST(stats ->> '$.record.win' AS BIGINT) AS wins,
    TRY_CAST(stats ->> '$.record.loss' AS BIGINT) AS losses,
    TRY_CAST(stats ->> '$.record.draw' AS BIGINT) AS draws
FROM members
WHERE json_type(stats) = 'OBJECT'
