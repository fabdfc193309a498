-- uses: typed_games
WITH starts AS (
    SELECT time_class, start_dt IS NULL OR start_dt > end_dt AS bad FROM typed_games
), verdicts AS (
    SELECT 'bad_start' AS check_name, bad FROM starts
    UNION ALL SELECT 'bad_start_daily', bad FROM starts WHERE time_class = 'daily'
    UNION ALL SELECT 'bad_start_live', bad FROM starts WHERE time_class <> 'daily'
    UNION ALL SELECT 'no_end', end_dt IS NULL FROM typed_games
    UNION ALL SELECT 'no_elo_rated', white_elo IS NULL OR black_elo IS NULL FROM typed_games WHERE rated = 'true'
)
SELECT check_name, CAST(count(*) FILTER (bad) AS DOUBLE) AS bad_count, CAST(count(*) AS DOUBLE) AS total_count,
    bad_count / total_count AS bad_ratio
FROM verdicts
GROUP BY check_name
HAVING bad_ratio > 0.01
