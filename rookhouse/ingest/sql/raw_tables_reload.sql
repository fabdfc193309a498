-- uses: raw_rows
SELECT table_name, count(username) AS row_count, count(DISTINCT username) AS players,
    count(username) - count(payload) AS null_payloads,
    min(ingested_at_utc) AS first_ingested_at, max(ingested_at_utc) AS last_ingested_at
FROM (SELECT unnest(['games', 'player', 'archives', 'player_stats', 'games_to_move', 'tournaments']) AS table_name)
LEFT JOIN raw_rows USING (table_name)
GROUP BY table_name
