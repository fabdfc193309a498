-- uses: player_games
SELECT username, colour, eco, count(*) AS games, sum(score) AS points,
    sum(1 / (1 + pow(10, (opponent_rating - rating) / 400))) AS expected_points, points - expected_points AS surplus
FROM player_games
WHERE eco <> '' AND score + rating + opponent_rating IS NOT NULL
GROUP BY username, colour, eco
