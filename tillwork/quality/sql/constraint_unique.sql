-- Users who would share an email after a merge.
WITH merged AS (
  SELECT source_user_id, email FROM raw_users WHERE source_user_id IS NOT NULL
  QUALIFY row_seq = max(row_seq) OVER (PARTITION BY source_user_id)
  UNION ALL
  SELECT source_user_id, email FROM store_users ANTI JOIN raw_users USING (source_user_id)
)
SELECT source_user_id, email, count(*) OVER (PARTITION BY email) AS holders,
       user_id IS NOT NULL AS held_before
FROM merged LEFT JOIN store_users USING (source_user_id, email)
WHERE email IS NOT NULL
QUALIFY holders > 1
