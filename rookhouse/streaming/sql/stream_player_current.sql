-- uses: profile_polls
SELECT * FROM (
    SELECT username, ingested_at_utc AS last_poll_at, failed AS last_poll_failed FROM profile_polls
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY ingested_at_utc DESC) = 1)
LEFT JOIN (
    SELECT username, ingested_at_utc AS profile_at, name, league, status, followers FROM profile_polls WHERE is_object
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY ingested_at_utc DESC) = 1
) USING (username)
