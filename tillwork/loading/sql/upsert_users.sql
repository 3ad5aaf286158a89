-- All raw users merged into the store, unchecked.
WITH latest AS (
  SELECT *, min(row_seq) OVER (PARTITION BY source_user_id) AS first_seq
  FROM raw_users WHERE source_user_id IS NOT NULL
  QUALIFY row_seq = max(row_seq) OVER (PARTITION BY source_user_id)
)
SELECT coalesce(s.user_id, (SELECT coalesce(max(user_id), 0) FROM store_users)
         + row_number() OVER (PARTITION BY s.user_id ORDER BY first_seq)) AS user_id,
       source_user_id, r.name, r.email, r.reg_date AS registration_date,
       CASE WHEN s.user_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM latest r LEFT JOIN store_users s USING (source_user_id)
UNION ALL
SELECT *, 'kept' FROM store_users ANTI JOIN latest USING (source_user_id)
