-- uses: logged_polls
WITH failures AS (
    SELECT *, (
        SELECT min(ingested_at_utc) FROM logged_polls later
        WHERE later.log_name = p.log_name AND later.username = p.username
            AND later.ingested_at_utc > p.ingested_at_utc AND later.payload IS NOT NULL) AS recovered_at
    FROM logged_polls p
    WHERE payload IS NULL
)
SELECT log_name, username, min(ingested_at_utc) AS first_failed_at, max(ingested_at_utc) AS last_failed_at,
    count(*) AS failed_polls, count(*) FILTER (starts_with(error, 'not_found: ')) AS not_found_polls,
    last(error ORDER BY ingested_at_utc) AS last_error, recovered_at
FROM failures
GROUP BY log_name, username, recovered_at
