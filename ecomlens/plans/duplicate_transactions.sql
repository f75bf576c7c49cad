-- Transaction ids reported by more than one purchase row.
SELECT ecommerce.transaction_id AS transaction_id, COUNT(*) AS purchase_rows,
       COUNT(DISTINCT event_timestamp) AS distinct_timestamps, MIN(event_timestamp) AS first_ts,
       MAX(event_timestamp) AS last_ts, COUNT(DISTINCT user_pseudo_id) AS users,
       COUNT(DISTINCT ecommerce.purchase_revenue) AS distinct_revenues
FROM ga_events
WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL AND ecommerce.transaction_id <> '(not set)'
GROUP BY 1 HAVING COUNT(*) >= 2
