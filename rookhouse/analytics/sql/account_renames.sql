-- uses: profile_polls
SELECT *, first(username) OVER (PARTITION BY player_id ORDER BY last_seen_at DESC, username) AS current_username
FROM (
    SELECT player_id, username, min(ingested_at_utc) AS first_seen_at, max(ingested_at_utc) AS last_seen_at
    FROM profile_polls WHERE player_id IS NOT NULL GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY player_id) > 1
