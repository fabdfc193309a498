-- uses: active_dates
WITH weeks AS (
    SELECT username, CAST(date_trunc('week', first_date) AS DATE) AS cohort_week,
        CAST(date_trunc('week', game_date) AS DATE) AS game_week, max(game_week) OVER () AS last_week
    FROM active_dates
)
SELECT cohort_week, weeks_since, count(DISTINCT username) AS cohort_size,
    count(DISTINCT username) FILTER (game_week = cohort_week + 7 * weeks_since) AS active_players,
    active_players / cohort_size AS retention
FROM (SELECT *, CAST(unnest(generate_series((last_week - cohort_week) // 7)) AS INTEGER) AS weeks_since FROM weeks)
GROUP BY cohort_week, weeks_since
