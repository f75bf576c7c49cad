-- Per day, market and site-search segment: users, revenue, ARPU and ARPPU.
WITH d AS (
  SELECT shard_date AS event_date, user_pseudo_id AS u,
         coalesce(MAX(list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value), 'N/A') AS market_id,
         SUM(CASE WHEN event_name = 'purchase'
                  THEN CAST(list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value AS DECIMAL(38, 9))
                  ELSE 0 END) AS revenue,
         bool_or(event_name IN ('user_engagement', 'session_start')) AS active,
         bool_or(event_name = 'view_search_results') AS searched
  FROM ga_events GROUP BY shard_date, user_pseudo_id
),
g AS (
  SELECT event_date, market_id,
         CASE WHEN searched THEN 'Did Site Search' ELSE 'Did Not Site Search' END AS site_search_segment,
         COUNT(u) AS total_users,
         COUNT(*) FILTER (WHERE u IS NOT NULL AND active) AS active_users,
         COUNT(*) FILTER (WHERE u IS NOT NULL AND revenue > 0) AS paying_users,
         CAST(SUM(revenue) AS DOUBLE) AS total_revenue
  FROM d GROUP BY ALL
)
SELECT *, total_revenue / nullif(active_users, 0) AS ARPU, total_revenue / nullif(paying_users, 0) AS ARPPU
FROM g
