-- Per day, market, category and item: viewing sessions, buying sessions and revenue.
WITH e AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date,
         list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id,
         user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS s,
         event_name, unnest(items) AS it
  FROM ga_events WHERE event_name IN ('view_item', 'purchase')
)
SELECT date, market_id, it.item_category AS item_category, it.item_name AS item_name,
       COUNT(DISTINCT CASE WHEN event_name = 'view_item' THEN s END) AS view_item_sessions,
       COUNT(DISTINCT CASE WHEN event_name = 'purchase' THEN s END) AS sessions_purchase,
       CAST(coalesce(SUM(CASE WHEN event_name = 'purchase'
                              THEN CAST(it.price AS DECIMAL(38, 9)) * CAST(it.quantity AS DECIMAL(38, 0)) END), 0) AS DOUBLE) AS item_revenue
FROM e GROUP BY ALL
