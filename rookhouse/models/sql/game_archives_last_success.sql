-- uses: listed_archives
WITH dated AS (
    SELECT
        md5(username || '-' || coalesce(archive_url, '_dbt_utils_surrogate_key_null_')) AS id,
        username,
        ingested_at_utc AT TIME ZONE 'UTC' AS ingested_dt,
        archive_url,
        TRY_CAST(
            nullif(regexp_extract(regexp_extract(archive_url, '(?s)games/(.*)', 1), '^\d{4}/\d\d?$'), '') || '/1'
                AS DATE
        ) AS archive_month
    FROM listed_archives
)
SELECT *,
    row_number() OVER (PARTITION BY username ORDER BY archive_month DESC NULLS FIRST, id) = 1
        AS flag_most_recent_archive
FROM dated
