-- Weekly retention by week of first activity.
WITH w AS (
  SELECT DISTINCT user_pseudo_id AS u, date_trunc('week', strptime(event_date, '%Y%m%d')::DATE)::DATE AS week
  FROM ga_events WHERE user_pseudo_id IS NOT NULL
),
c AS (SELECT u, MIN(week) AS cohort_week FROM w GROUP BY u),
s AS (SELECT cohort_week, COUNT(*) AS cohort_users FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_number, s.cohort_users,
       COUNT(*) AS active_users
FROM w JOIN c USING (u) JOIN s USING (cohort_week)
GROUP BY ALL
