-- Numbered versions of each product's category and price.
WITH log AS (
  SELECT source_product_id, category, price, NULL::BIGINT AS batch_id, NULL::BIGINT AS row_seq
  FROM store_products
  UNION ALL
  SELECT source_product_id, category, TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(12, 2)) AS cents,
         batch_id, row_seq
  FROM raw_products
  WHERE source_product_id IS NOT NULL AND category IS NOT NULL AND price >= 0 AND cents IS NOT NULL
), starts AS (
  SELECT * FROM log
  WINDOW timeline AS (PARTITION BY source_product_id ORDER BY batch_id NULLS FIRST, row_seq)
  QUALIFY category IS DISTINCT FROM lag(category) OVER timeline
    OR price IS DISTINCT FROM lag(price) OVER timeline
)
SELECT source_product_id, CAST(row_number() OVER versions AS INTEGER) AS version, category, price,
       batch_id AS from_batch_id, lead(batch_id) OVER versions AS to_batch_id
FROM starts
WINDOW versions AS (PARTITION BY source_product_id ORDER BY batch_id NULLS FIRST, row_seq)
