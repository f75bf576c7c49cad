-- Per day, market, item name and category: units and sessions added beside units and
-- sessions removed, and the removed share of added units.
WITH e AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date,
         list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id,
         user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS s,
         event_name = 'add_to_cart' AS is_add,
         unnest(items) AS it
  FROM ga_events
  WHERE event_name IN ('add_to_cart', 'remove_from_cart')
),
g AS (
  SELECT date, market_id, it.item_name AS item_name, it.item_category AS item_category,
         coalesce(SUM(CASE WHEN is_add THEN it.quantity END), 0) AS units_added,
         coalesce(SUM(CASE WHEN NOT is_add THEN it.quantity END), 0) AS units_removed,
         COUNT(DISTINCT CASE WHEN is_add THEN s END) AS sessions_adding,
         COUNT(DISTINCT CASE WHEN NOT is_add THEN s END) AS sessions_removing
  FROM e
  WHERE it.item_name IS NOT NULL
  GROUP BY ALL
)
SELECT *, units_removed::DOUBLE / nullif(units_added, 0) AS removal_rate FROM g
