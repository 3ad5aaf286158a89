-- Each order at the price of the batch that first gave it its product, and at the final price.
WITH prices AS (
  SELECT source_product_id, NULL::BIGINT AS batch_id, NULL::BIGINT AS row_seq, price
  FROM store_products
  UNION ALL
  SELECT source_product_id, batch_id, row_seq,
         TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(12, 2)) AS cents
  FROM raw_products
  WHERE source_product_id IS NOT NULL AND category IS NOT NULL AND price >= 0 AND cents IS NOT NULL
), final_prices AS (
  SELECT source_product_id, last(price ORDER BY batch_id NULLS FIRST, row_seq) AS price_now
  FROM prices
  GROUP BY source_product_id
), versions AS (
  SELECT source_order_id, p.source_product_id, order_date, quantity,
         NULL::BIGINT AS batch_id, NULL::BIGINT AS row_seq, price
  FROM store_orders JOIN store_products p USING (product_id)
  UNION ALL
  SELECT source_order_id, o.source_product_id, order_date, quantity, o.batch_id, o.row_seq,
         last(price ORDER BY p.batch_id NULLS FIRST, p.row_seq)
  FROM raw_orders o JOIN prices p USING (source_product_id)
  WHERE (p.batch_id IS NULL OR p.batch_id <= o.batch_id) AND quantity >= 1
    AND source_order_id IS NOT NULL AND source_user_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY ALL
)
SELECT source_order_id, source_product_id, order_date, quantity,
       first_value(v.batch_id) OVER same_product AS batch_id,
       first_value(price) OVER same_product AS price_then, price_now,
       CAST(quantity * price_then::DECIMAL(24, 2) AS DECIMAL(38, 2)) AS revenue_then,
       CAST(quantity * price_now::DECIMAL(24, 2) AS DECIMAL(38, 2)) AS revenue_now
FROM versions v JOIN final_prices USING (source_product_id)
WINDOW same_product AS (
  PARTITION BY source_order_id, source_product_id ORDER BY v.batch_id NULLS FIRST, row_seq
)
QUALIFY row_number() OVER (
  PARTITION BY source_order_id ORDER BY v.batch_id DESC NULLS LAST, row_seq DESC
) = 1
