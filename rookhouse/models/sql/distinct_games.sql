-- uses: chosen_copies
SELECT game_url, copies, lower(white_username) AS white_account, lower(black_username) AS black_account,
    end_dt, time_class, eco, tournament_url, white_elo, black_elo,
    CAST(CASE result WHEN '1-0' THEN 1 WHEN '1/2-1/2' THEN 0.5 WHEN '0-1' THEN 0 END AS DOUBLE) AS white_score
FROM chosen_copies
