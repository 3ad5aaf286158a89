-- Negative prices and non-positive quantities after an unchecked merge.
WITH loadable AS (
  SELECT * FROM raw_orders
  WHERE source_user_id IN (
      SELECT source_user_id FROM store_users UNION SELECT source_user_id FROM raw_users)
    AND source_product_id IN (
      SELECT source_product_id FROM store_products UNION SELECT source_product_id FROM raw_products)
), prices AS (
  SELECT price < -1 OR TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(12, 2)) < 0 AS broken
  FROM raw_products WHERE source_product_id IS NOT NULL
  QUALIFY row_seq = max(row_seq) OVER (PARTITION BY source_product_id)
  UNION ALL
  SELECT price < 0 FROM store_products ANTI JOIN raw_products USING (source_product_id)
), quantities AS (
  SELECT quantity FROM loadable WHERE source_order_id IS NOT NULL
  QUALIFY row_seq = max(row_seq) OVER (PARTITION BY source_order_id)
  UNION ALL
  SELECT quantity FROM store_orders ANTI JOIN loadable USING (source_order_id)
)
SELECT 'products' AS table_name, 'price_not_negative' AS constraint_name,
       count(*) AS rows_checked, count(*) FILTER (broken) AS violations
FROM prices
UNION ALL
SELECT 'orders', 'quantity_positive', count(*), count(*) FILTER (quantity < 1) FROM quantities
