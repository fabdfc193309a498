-- uses: tracked_deliveries
SELECT * FROM tracked_deliveries
WHERE end_time_utc IS NULL
    OR end_time_utc <= fetched_at AND (mark IS NULL OR end_time_utc >= mark + INTERVAL 1 SECOND)
