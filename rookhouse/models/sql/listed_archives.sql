-- The elements of the list in each player's newest poll that returned something.
WITH newest AS (
    SELECT username, ingested_at_utc, TRY_CAST(payload AS JSON) ->> '$.archives[*]' AS urls
    FROM raw_archives
    WHERE payload IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY ingested_at_utc DESC) = 1
)
SELECT username, CAST(generate_subscripts(urls, 1) - 1 AS INTEGER) AS archive_index, unnest(urls) AS archive_url,
    ingested_at_utc
FROM newest
