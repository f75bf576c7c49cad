-- Seconds from the start of checkout to each later step, per day and market.
WITH e AS (
  SELECT user_pseudo_id AS u, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         event_name AS step, event_timestamp AS ts, strptime(event_date, '%Y%m%d')::DATE AS date,
         upper(regexp_replace(list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value,
                              '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS market_id
  FROM ga_events
),
starts AS (
  SELECT * FROM e WHERE step = 'begin_checkout' AND u IS NOT NULL AND sid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY u, sid ORDER BY ts, date NULLS LAST, market_id NULLS LAST) = 1
),
reached AS (
  SELECT s.date, s.market_id, s.u, s.sid, k.step,
         (SELECT min(e.ts) FROM e WHERE e.u = s.u AND e.sid = s.sid AND e.step = k.step AND e.ts > s.ts) - s.ts AS waited
  FROM starts s, (VALUES ('add_shipping_info'), ('add_payment_info'), ('purchase')) k(step)
)
SELECT date, market_id, step, count(*) AS checkout_sessions, count(waited) AS step_sessions,
       quantile_cont(waited, 0.5) / 1e6 AS median_seconds, quantile_cont(waited, 0.9) / 1e6 AS p90_seconds
FROM reached GROUP BY ALL
