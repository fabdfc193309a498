-- uses: typed_games
WITH sided AS (
    SELECT *, coalesce(lower(username) = lower(white_username), false) AS is_white,
        CAST(CASE result WHEN '1-0' THEN 1 WHEN '1/2-1/2' THEN 0.5 WHEN '0-1' THEN 0 END AS DOUBLE) AS white_score
    FROM typed_games
    WHERE lower(username) IN (lower(white_username), lower(black_username))
)
SELECT username, game_url, end_dt, time_class, eco, tournament_url,
    if(is_white, 'white', 'black') AS colour,
    lower(if(is_white, black_username, white_username)) AS opponent,
    if(is_white, white_elo, black_elo) AS rating,
    if(is_white, black_elo, white_elo) AS opponent_rating,
    if(is_white, white_accuracy, black_accuracy) AS accuracy,
    if(is_white, white_score, 1 - white_score) AS score
FROM sided
