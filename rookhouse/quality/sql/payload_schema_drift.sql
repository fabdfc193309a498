-- uses: raw_rows
WITH objects AS (
    SELECT 'raw_' || table_name AS source_table, ingested_at_utc, TRY_CAST(payload AS JSON) AS doc,
        row_number() OVER () AS number, count(*) OVER (PARTITION BY table_name) AS in_table
    FROM raw_rows
    WHERE json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
), members AS (
    SELECT * FROM (
        SELECT * EXCLUDE doc, generate_subscripts(json_keys(doc), 1) AS place, unnest(json_keys(doc)) AS field,
            unnest(json_type(doc, '$.*')) AS kind
        FROM objects)
    QUALIFY place = max(place) OVER (PARTITION BY number, field)
)
SELECT source_table, field,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS row_count, count(*) / max(in_table) AS share,
    min(ingested_at_utc) AS first_seen_at, max(ingested_at_utc) AS last_seen_at
FROM members
GROUP BY ALL
