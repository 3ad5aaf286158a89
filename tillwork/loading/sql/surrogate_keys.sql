-- User keys after the deletions and the new arrivals.
WITH remaining AS (SELECT * FROM store_users ANTI JOIN user_deletions USING (source_user_id))
SELECT source_user_id, user_id, false AS is_new FROM remaining
UNION ALL
SELECT source_user_id,
       (SELECT coalesce(max(user_id), 0) FROM store_users)
         + row_number() OVER (ORDER BY min(row_seq)),
       true
FROM raw_users ANTI JOIN remaining USING (source_user_id)
WHERE source_user_id IS NOT NULL
GROUP BY source_user_id
