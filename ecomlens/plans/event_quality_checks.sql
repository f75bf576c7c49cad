-- Per shard: rows, duplicates and rows breaking the export's expectations.
WITH d AS (SELECT shard_date, COUNT(*) - COUNT(DISTINCT ga_events) AS dups FROM ga_events GROUP BY shard_date),
k AS (
  SELECT shard_date, COUNT(*) AS row_count,
         COUNT(*) FILTER (WHERE user_pseudo_id IS NULL) AS null_user_rows,
         COUNT(*) FILTER (WHERE list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value IS NULL) AS missing_session_rows,
         COUNT(*) FILTER (WHERE len(list_filter(list_transform(event_params, lambda p: p.key), lambda x: x IS NOT NULL))
                              > len(list_distinct(list_transform(event_params, lambda p: p.key)))) AS repeated_key_rows,
         COUNT(*) FILTER (WHERE shard_date > strptime(event_date, '%Y%m%d')::DATE) AS late_rows,
         COUNT(*) FILTER (WHERE list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value IS NULL AND list_filter(event_params, lambda p: p.key = 'value')[1].value.int_value IS NOT NULL) AS int_slot_value_rows,
         COUNT(*) FILTER (WHERE event_name = 'purchase' AND (ecommerce.transaction_id IS NULL OR ecommerce.transaction_id = '(not set)'))
           AS invalid_transaction_purchases
  FROM ga_events GROUP BY shard_date
)
SELECT k.shard_date, row_count, CAST(d.dups AS BIGINT) AS duplicate_rows, null_user_rows, missing_session_rows,
       repeated_key_rows, late_rows, int_slot_value_rows, invalid_transaction_purchases
FROM k JOIN d USING (shard_date)
