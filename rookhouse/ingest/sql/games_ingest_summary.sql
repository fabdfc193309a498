-- uses: roster_load, games_in_range
SELECT (SELECT count(*) FROM roster_load WHERE problem IS NULL) AS players_seen,
    count(DISTINCT username) AS players_ingested,
    count(*) FILTER (game_url <> '') AS games_upserted
FROM games_in_range
