-- uses: own_moves
WITH flagged AS (
    SELECT *, bool_or(seconds_left < time_control_seconds * 0.1) OVER game AS in_trouble,
        round = min(round) OVER game AS is_first
    FROM own_moves
    WHERE score IS NOT NULL AND time_control_seconds > 0 AND seconds_left IS NOT NULL
    WINDOW game AS (PARTITION BY username, game_url)
)
SELECT username, time_class, count(*) FILTER (is_first) AS games,
    count(*) FILTER (is_first AND in_trouble) AS trouble_games, count(*) AS moves,
    avg(think_seconds) AS mean_think_seconds,
    avg(score) FILTER (is_first AND in_trouble) AS trouble_score,
    avg(score) FILTER (is_first AND NOT in_trouble) AS calm_score
FROM flagged
GROUP BY username, time_class
