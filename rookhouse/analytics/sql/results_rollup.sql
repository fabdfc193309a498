-- uses: player_games
SELECT CAST(grouping(username, time_class, colour) AS INTEGER) AS totalled, username, time_class, colour,
    count(*) AS games,
    count(*) FILTER (score = 1) AS wins, count(*) FILTER (score = 0.5) AS draws, count(*) FILTER (score = 0) AS losses,
    avg(score) AS mean_score, avg(opponent_rating) AS mean_opponent_rating
FROM player_games
WHERE score IS NOT NULL
GROUP BY CUBE (username, time_class, colour)
HAVING games > 0
