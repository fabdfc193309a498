WITH early_games AS (
    SELECT * FROM raw_games WHERE ingested_at_utc < TIMESTAMPTZ '2024-03-15 00:00:00+00'
), early_polls AS (
    SELECT * FROM raw_player WHERE ingested_at_utc < TIMESTAMPTZ '2024-03-15 00:00:00+00'
), earlier AS (
    WITH raw_games AS (SELECT * FROM early_games), raw_player AS (SELECT * FROM early_polls)
    SELECT * FROM @online_sessions
)
SELECT id, username, session_id,
    CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    o.session_start_dt AS old_start_dt, o.session_end_dt AS old_end_dt,
    n.session_start_dt AS new_start_dt, n.session_end_dt AS new_end_dt
FROM earlier o FULL JOIN @online_sessions n USING (id, username, session_id)
WHERE old_start_dt IS DISTINCT FROM new_start_dt OR old_end_dt IS DISTINCT FROM new_end_dt
