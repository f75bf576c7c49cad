-- Checkout sessions per market and day with error, payment-info and purchase shares.
WITH g AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date,
         list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         bool_or(event_name = 'begin_checkout') AS begun,
         bool_or(coalesce(list_has_any(list_transform(list_filter(event_params, lambda p: p.key = 'error_id'),
                                                      lambda p: p.value.string_value), ['checkout']), false)) AS err,
         bool_or(event_name = 'add_payment_info') AS payment,
         bool_or(event_name = 'purchase') AS purchased
  FROM ga_events GROUP BY ALL
),
c AS (
  SELECT market_id, date,
         COUNT(*) FILTER (WHERE sid IS NOT NULL AND begun) AS total_checkout_sessions,
         COUNT(*) FILTER (WHERE sid IS NOT NULL AND begun AND err) AS sessions_with_error,
         COUNT(*) FILTER (WHERE sid IS NOT NULL AND begun AND payment) AS sessions_with_payment_info,
         COUNT(*) FILTER (WHERE sid IS NOT NULL AND begun AND purchased) AS sessions_with_purchase
  FROM g GROUP BY market_id, date
)
SELECT *,
       sessions_with_error::DOUBLE / nullif(total_checkout_sessions, 0) AS error_rate,
       sessions_with_payment_info::DOUBLE / nullif(total_checkout_sessions, 0) AS payment_info_rate,
       sessions_with_purchase::DOUBLE / nullif(total_checkout_sessions, 0) AS purchase_rate
FROM c
