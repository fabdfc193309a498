-- uses: roster_load
SELECT request_id, entry_no, username, high_water_mark, high_water_mark + INTERVAL 1 SECOND AS fetch_from
FROM ingest_requests
JOIN roster_load ON problem IS NULL AND (coalesce(len(usernames), 0) = 0 OR list_contains(usernames, username))
LEFT JOIN (SELECT username, max(end_time_utc) AS high_water_mark FROM raw_games GROUP BY username) USING (username)
