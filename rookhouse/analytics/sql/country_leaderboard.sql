-- uses: typed_player_stats, profile_versions
SELECT username, time_class, country, rating,
    rank() OVER (PARTITION BY time_class ORDER BY rating DESC) AS overall_rank,
    if(country IS NULL, NULL, rank() OVER (PARTITION BY time_class, country ORDER BY rating DESC)) AS country_rank,
    cume_dist() OVER (PARTITION BY time_class ORDER BY rating) AS percentile
FROM (
    SELECT username, time_class, arg_max(rating, ingested_dt) AS rating
    FROM typed_player_stats WHERE rating IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT username, country FROM profile_versions WHERE is_current) USING (username)
