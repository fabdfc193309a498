-- uses: profile_polls
SELECT
    md5(username || '-' || CAST(ingested_at_utc AT TIME ZONE 'UTC' AS VARCHAR)) AS id,
    username, player_id, api_id, url, name, avatar, league, status, country, is_streamer, verified, followers,
    ingested_at_utc AT TIME ZONE 'UTC' AS ingested_dt,
    joined_dt,
    streaming_platforms,
    row_number() OVER (PARTITION BY username ORDER BY ingested_at_utc DESC) = 1 AS flag_latest_snapshot,
    greatest(reported_dt, (
        SELECT max(end_time_utc) AT TIME ZONE 'UTC' FROM raw_games g
        WHERE g.username = p.username AND g.end_time_utc <= p.ingested_at_utc
    )) AS last_online_dt
FROM profile_polls p
