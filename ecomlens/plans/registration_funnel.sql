-- Per day: registration starters, finishers, same-day buyers and their revenue.
WITH e AS (
  SELECT shard_date AS event_date, user_pseudo_id AS u,
         CASE WHEN event_name = 'registration_step' THEN
           lower(regexp_replace(list_filter(event_params, lambda p: p.key = 'registration_step')[1].value.string_value,
                                '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) END AS step,
         ecommerce.purchase_revenue AS rev
  FROM ga_events
  WHERE event_name IN ('registration_step', 'purchase') AND user_pseudo_id IS NOT NULL
),
d AS (
  SELECT event_date, u,
         SUM(coalesce(CAST(rev AS DECIMAL(38, 9)), 0)) AS revenue,
         coalesce(bool_or(step = 'pageview'), false) AS started,
         coalesce(bool_or(step IN ('registration complete', 'registration_complete')), false) AS finished,
         coalesce(bool_or(rev > 0), false) AS bought
  FROM e GROUP BY event_date, u
)
SELECT event_date,
       COUNT(*) FILTER (WHERE started) AS users_started,
       CAST(round(SUM(CASE WHEN started THEN revenue ELSE 0 END), 2) AS DOUBLE) AS revenue_pool_starters,
       COUNT(*) FILTER (WHERE finished) AS users_registered,
       COUNT(*) FILTER (WHERE finished AND bought) AS users_converted_same_day,
       CAST(round(SUM(CASE WHEN finished THEN revenue ELSE 0 END), 2) AS DOUBLE) AS revenue_from_registrations
FROM d GROUP BY event_date
