-- uses: model_keys, quality_report
SELECT model, count(k.model) AS row_count, count(DISTINCT key) AS distinct_keys,
    if(model = 'live_game_moves', NULL, count(DISTINCT username)) AS players, status
FROM (
    SELECT model, arg_min(status, list_position(['error', 'warn', 'pass'], status)) AS status
    FROM quality_report GROUP BY model)
LEFT JOIN model_keys k USING (model)
GROUP BY model, status
