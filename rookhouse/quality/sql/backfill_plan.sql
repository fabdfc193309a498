-- uses: archive_coverage, roster_load
SELECT username, archive_month, min(archive_url) AS archive_url,
    CAST(row_number() OVER (PARTITION BY username ORDER BY archive_month DESC) AS INTEGER) AS priority
FROM archive_coverage JOIN game_archives_last_success USING (username, archive_month)
WHERE status = 'missing' AND username IN (SELECT username FROM roster_load WHERE problem IS NULL)
GROUP BY username, archive_month
