-- uses: typed_games
-- The stored copy that stands for each real game.
SELECT *, count(*) OVER (PARTITION BY game_url) AS copies
FROM typed_games
QUALIFY row_number() OVER (PARTITION BY game_url ORDER BY result IS NULL, ingested_dt DESC, username) = 1
