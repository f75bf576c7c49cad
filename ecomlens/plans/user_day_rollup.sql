-- One row per user and shard day with activity, search, purchase and revenue.
SELECT shard_date AS date, user_pseudo_id, COUNT(*) AS events,
       COUNT(DISTINCT list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value) AS sessions,
       MAX(list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value) AS market_id,
       bool_or(event_name IN ('user_engagement', 'session_start')) AS active,
       bool_or(event_name = 'view_search_results') AS searched,
       bool_or(event_name = 'purchase') AS purchased,
       CAST(SUM(CASE WHEN event_name = 'purchase' THEN CAST(list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value AS DECIMAL(38, 9)) END) AS DOUBLE) AS revenue,
       MIN(event_timestamp) AS first_ts, MAX(event_timestamp) AS last_ts
FROM ga_events WHERE user_pseudo_id IS NOT NULL
GROUP BY shard_date, user_pseudo_id
