-- Stored games with their payload as JSON, or null where it is unreadable.
SELECT *, TRY_CAST(payload AS JSON) AS doc FROM raw_games
