-- uses: distinct_games
SELECT account_a, account_b, count(*) AS games, count(*) FILTER (winner = account_a) AS a_wins,
    count(*) FILTER (winner = account_b) AS b_wins, count(*) - count(winner) AS draws,
    min(end_dt) AS first_end_dt, max(end_dt) AS last_end_dt
FROM (
    SELECT least(white_account, black_account) AS account_a, greatest(white_account, black_account)
        AS account_b, end_dt,
        CASE white_score WHEN 1 THEN white_account WHEN 0 THEN black_account END AS winner
    FROM distinct_games WHERE white_score IS NOT NULL AND white_account <> black_account)
GROUP BY account_a, account_b
