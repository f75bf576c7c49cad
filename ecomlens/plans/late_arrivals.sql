-- Event days that received rows in later shards.
SELECT strptime(event_date, '%Y%m%d')::DATE AS event_day, shard_date, CAST(shard_date - strptime(event_date, '%Y%m%d')::DATE AS INTEGER) AS days_late,
       COUNT(*) AS late_rows, COUNT(DISTINCT user_pseudo_id) AS users
FROM ga_events WHERE shard_date > strptime(event_date, '%Y%m%d')::DATE
GROUP BY ALL
