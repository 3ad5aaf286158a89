-- All raw products merged into the store, unchecked.
WITH latest AS (
  SELECT *, min(row_seq) OVER (PARTITION BY source_product_id) AS first_seq
  FROM raw_products WHERE source_product_id IS NOT NULL
  QUALIFY row_seq = max(row_seq) OVER (PARTITION BY source_product_id)
)
SELECT coalesce(s.product_id, (SELECT coalesce(max(product_id), 0) FROM store_products)
         + row_number() OVER (PARTITION BY s.product_id ORDER BY first_seq)) AS product_id,
       source_product_id, r.name AS product_name, r.category,
       TRY_CAST(CAST(r.price AS VARCHAR) AS DECIMAL(12, 2)) AS price,
       CASE WHEN s.product_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM latest r LEFT JOIN store_products s USING (source_product_id)
UNION ALL
SELECT *, 'kept' FROM store_products ANTI JOIN latest USING (source_product_id)
