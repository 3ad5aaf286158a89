-- Where each raw order's user came from, once both streams have ended.
WITH arrivals AS (
  SELECT source_user_id, min(batch_id) AS user_batch_id
  FROM raw_users ANTI JOIN store_users USING (source_user_id)
  GROUP BY source_user_id
)
SELECT row_seq, source_order_id, source_user_id,
       CASE WHEN source_user_id IN (SELECT source_user_id FROM store_users) THEN 'stored'
            WHEN user_batch_id <= batch_id THEN 'on_time'
            WHEN user_batch_id > batch_id THEN 'late'
            ELSE 'waiting' END AS status,
       user_batch_id
FROM raw_orders LEFT JOIN arrivals USING (source_user_id)
