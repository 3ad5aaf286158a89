-- Cohort sizes and active users under stored and under corrected signup dates.
WITH signups AS (
  SELECT user_id, false AS corrected, registration_date AS signup FROM store_users
  UNION ALL
  SELECT user_id, true,
         coalesce(arg_max(reg_date, row_seq) FILTER (reg_date IS NOT NULL), registration_date)
  FROM store_users LEFT JOIN raw_users USING (source_user_id)
  GROUP BY user_id, registration_date
), members AS (
  SELECT user_id, corrected, date_trunc('month', signup)::DATE AS cohort FROM signups
), sizes AS (
  SELECT cohort, count(*) FILTER (NOT corrected) AS size_before,
         count(*) FILTER (corrected) AS size_after
  FROM members GROUP BY cohort
)
SELECT cohort, date_diff('month', cohort, order_date)::INT AS month_number, size_before, size_after,
       count(DISTINCT user_id) FILTER (NOT corrected) AS active_before,
       count(DISTINCT user_id) FILTER (corrected) AS active_after
FROM store_orders JOIN members USING (user_id) JOIN sizes USING (cohort)
GROUP BY ALL
