-- uses: profile_polls
WITH polls AS (
    SELECT DISTINCT username, ingested_at_utc, name, league, status, country FROM profile_polls WHERE is_object
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY username ORDER BY ingested_at_utc)
        - row_number() OVER (PARTITION BY username, name, league, status, country ORDER BY ingested_at_utc) AS island
    FROM polls
), versions AS (
    SELECT username, name, league, status, country, island, min(ingested_at_utc) AS valid_from, count(*) AS polls
    FROM islands
    GROUP BY ALL
)
SELECT username, CAST(row_number() OVER player AS INTEGER) AS version_no, name, league, status, country, valid_from,
    lead(valid_from) OVER player AS valid_to, lead(valid_from) OVER player IS NULL AS is_current, polls
FROM versions
WINDOW player AS (PARTITION BY username ORDER BY valid_from)
