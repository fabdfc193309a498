-- uses: chosen_copies, half_moves
WITH plies AS (
    SELECT game_url, result, move, 2 * round - if(side = 'white', 1, 0) AS depth
    FROM chosen_copies JOIN half_moves USING (username, game_url)
    WHERE result IN ('1-0', '0-1', '1/2-1/2') AND round BETWEEN 1 AND 5 AND move IS NOT NULL
), lines AS (
    SELECT depth, result, string_agg(move, ' ') OVER game AS line,
        string_agg(move, ' ') OVER (game ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS parent
    FROM plies
    WINDOW game AS (PARTITION BY game_url ORDER BY depth)
    QUALIFY row_number() OVER game = depth
)
SELECT depth, line, count(*) AS games, count(*) FILTER (result = '1-0') AS white_wins,
    count(*) FILTER (result = '1/2-1/2') AS draws, count(*) FILTER (result = '0-1') AS black_wins,
    count(*) / if(depth = 1, (SELECT count(*) FROM lines p WHERE p.depth = 1),
        (SELECT count(*) FROM lines p WHERE p.depth = l.depth - 1 AND p.line = l.parent)) AS share
FROM lines l
GROUP BY depth, line, parent
