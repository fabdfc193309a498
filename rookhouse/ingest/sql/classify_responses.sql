WITH parsed AS (
    SELECT *, TRY_CAST(body AS JSON) AS doc,
        if(coalesce(CAST(doc -> '$.message' AS VARCHAR), 'null') IN ('null', 'false', '0', '0.0', '""', '[]', '{}'),
            doc -> '$.error', doc -> '$.message') AS note_value,
        if(json_type(note_value) = 'VARCHAR', note_value ->> '$', '') AS note
    FROM (SELECT DISTINCT * FROM snapshot_responses)
), classified AS (
    SELECT *, CASE
        WHEN error IS NOT NULL THEN 'failed'
        WHEN body IS NULL OR json_type(doc) = 'NULL' THEN 'empty'
        WHEN doc IS NULL THEN 'unreadable'
        WHEN note <> '' AND (note ILIKE '%not found%' OR CAST(doc -> '$.code' AS VARCHAR) IN ('0', '0.0'))
        THEN 'not_found'
        ELSE 'ok' END AS outcome
    FROM parsed
)
SELECT seq, method, username, fetched_at, outcome, if(outcome = 'ok', body, NULL) AS payload,
    CASE outcome WHEN 'failed' THEN error WHEN 'unreadable' THEN 'unreadable'
        WHEN 'not_found' THEN 'not_found: ' || note
        END AS error
FROM classified
