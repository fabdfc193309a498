-- uses: own_moves
SELECT username,
    CAST(row_number() OVER (PARTITION BY username ORDER BY think_seconds DESC, game_url, round) AS INTEGER)
        AS think_rank,
    game_url, round, move, think_seconds
FROM own_moves
WHERE think_seconds > 0
QUALIFY think_rank <= 5
