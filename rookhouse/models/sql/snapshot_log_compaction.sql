-- uses: logged_polls
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY log_name, username ORDER BY ingested_at_utc)
        - row_number() OVER (PARTITION BY log_name, username, payload, error ORDER BY ingested_at_utc) AS island
    FROM logged_polls
)
SELECT log_name, username, min(ingested_at_utc) AS first_at, max(ingested_at_utc) AS last_at, count(*) AS polls,
    payload, error
FROM islands
GROUP BY log_name, username, payload, error, island
