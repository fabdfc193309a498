-- uses: distinct_games
WITH sides AS (
    SELECT tournament_url, unnest([white_account, black_account]) AS account,
        unnest([black_account, white_account]) AS opponent, unnest([white_score, 1 - white_score]) AS earned
    FROM distinct_games
    WHERE tournament_url <> '' AND white_score IS NOT NULL AND white_account <> black_account
), totals AS (
    SELECT tournament_url, account, count(*) AS games, sum(earned) AS points,
        sum((SELECT sum(o.earned) FROM sides o WHERE o.tournament_url = s.tournament_url AND o.account = s.opponent))
            AS opponent_points
    FROM sides s
    GROUP BY tournament_url, account
)
SELECT *, rank() OVER (PARTITION BY tournament_url ORDER BY points DESC, opponent_points DESC) AS place FROM totals
