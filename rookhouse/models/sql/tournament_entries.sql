WITH stages AS (
    SELECT *, unnest(['finished', 'in_progress', 'registered']) AS stage FROM (SELECT DISTINCT * FROM raw_tournaments)
), lists AS (
    SELECT *, (TRY_CAST(payload AS JSON) -> ('$.' || stage)) -> '$[*]' AS listed FROM stages
), entries AS (
    SELECT *, entry ->> '$.entered_at' AS entered_at
    FROM (SELECT *, generate_subscripts(listed, 1) AS place, unnest(listed) AS entry FROM lists)
)
SELECT username, ingested_at_utc, stage, CAST(place - 1 AS INTEGER) AS entry_index,
    entry ->> '$.url' AS tournament_url,
    entry ->> '$.status' AS status,
    CASE WHEN regexp_full_match(entered_at, '\d+') THEN make_timestamp(CAST(entered_at AS BIGINT) * 1000000)
        WHEN regexp_full_match(entered_at, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')
        THEN TRY_CAST(entered_at AS TIMESTAMP) END AS entered_dt,
    CAST(entered_dt AS DATE) AS entered_date,
    coalesce(entered_at, '') <> '' AND entered_dt IS NULL AS unparsed
FROM entries
