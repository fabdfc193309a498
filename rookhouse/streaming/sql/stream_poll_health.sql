-- uses: logged_polls
SELECT log_name, make_timestamptz((epoch_us(ingested_at_utc) // 900000000 - back) * 900000000) AS period_start,
    count(*) AS polls, count(*) - count(payload) AS failed_polls, failed_polls / polls AS failure_rate
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM logged_polls)
GROUP BY log_name, period_start
