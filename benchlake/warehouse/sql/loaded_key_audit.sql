-- uses: chunk_rows
WITH keyed AS (
  SELECT *, list_count(own_key) < len(own_key) OR count(*) OVER (PARTITION BY table_name, own_key) > 1 AS bad_key FROM chunk_rows)
SELECT name || '_key' AS check_name, count(line_no) AS checked, count(*) FILTER (bad_key) AS failed
FROM (VALUES ('customer'), ('customer_address'), ('store_sales'), ('store_returns')) t(name) LEFT JOIN keyed ON table_name = name
GROUP BY name
UNION ALL
SELECT name, count(line_no), count(line_no) FILTER (NOT EXISTS (
         SELECT 1 FROM chunk_rows p WHERE p.table_name = parent AND p.own_key::VARCHAR = c.parent_key::VARCHAR))
FROM (VALUES ('customer_to_address', 'customer', 'customer_address'), ('sales_to_customer', 'store_sales', 'customer'),
             ('returns_to_sales', 'store_returns', 'store_sales')) t(name, child, parent)
  LEFT JOIN chunk_rows c ON table_name = child AND list_count(parent_key) = len(parent_key)
GROUP BY name
