-- uses: player_games, distinct_games, results_rollup, rating_history, result_streaks, head_to_head, tournament_standings, opening_tree, time_trouble, longest_thinks, session_results, daily_online_time
SELECT 'player_games' AS report, count(*) AS row_count, count(DISTINCT username) AS players, NULL AS games
    FROM player_games
UNION ALL SELECT 'distinct_games', count(*), NULL, NULL
    FROM distinct_games
UNION ALL SELECT 'results_rollup', count(*), count(DISTINCT username), CAST(coalesce(sum(games), 0) AS BIGINT)
    FROM results_rollup
UNION ALL SELECT 'rating_history', count(*), count(DISTINCT username), CAST(coalesce(sum(games), 0) AS BIGINT)
    FROM rating_history
UNION ALL SELECT 'result_streaks', count(*), count(DISTINCT username), CAST(coalesce(sum(games), 0) AS BIGINT)
    FROM result_streaks
UNION ALL SELECT 'head_to_head', count(*), NULL, CAST(coalesce(sum(games), 0) AS BIGINT)
    FROM head_to_head
UNION ALL SELECT 'tournament_standings', count(*), NULL, CAST(coalesce(sum(games), 0) AS BIGINT)
    FROM tournament_standings
UNION ALL SELECT 'opening_tree', count(*), NULL, CAST(coalesce(sum(games), 0) AS BIGINT)
    FROM opening_tree
UNION ALL SELECT 'time_trouble', count(*), count(DISTINCT username), CAST(coalesce(sum(games), 0) AS BIGINT)
    FROM time_trouble
UNION ALL SELECT 'longest_thinks', count(*), count(DISTINCT username), NULL
    FROM longest_thinks
UNION ALL SELECT 'session_results', count(*), count(DISTINCT username), CAST(coalesce(sum(games), 0) AS BIGINT)
    FROM session_results
UNION ALL SELECT 'daily_online_time', count(*), count(DISTINCT username), NULL
    FROM daily_online_time
