-- Per day and sign-in segment: users, same-day purchasing users and their share.
WITH d AS (
  SELECT shard_date AS date, user_pseudo_id AS u,
         bool_or(event_name = 'login') AS login,
         bool_or(ecommerce.transaction_id IS NOT NULL AND ecommerce.transaction_id <> '(not set)') AS buy
  FROM ga_events WHERE user_pseudo_id IS NOT NULL
  GROUP BY shard_date, user_pseudo_id
)
SELECT date, CASE WHEN login THEN 'Logged In' ELSE 'Not Logged In' END AS login_segment,
       count(*) AS users, count(*) FILTER (WHERE buy) AS purchasing_users,
       (count(*) FILTER (WHERE buy))::DOUBLE / count(*) AS purchase_rate
FROM d GROUP BY ALL
