WITH chunks AS (
  SELECT file_name, name.table_name, try_cast(name.child AS INTEGER) AS child,
         try_cast(name.children AS INTEGER) AS children
  FROM (SELECT file_name,
               regexp_extract(file_name, '^(customer|customer_address|store_sales|store_returns)_(\d+)_(\d+)\.dat$',
                              ['table_name', 'child', 'children']) AS name
        FROM dat_lines)
  WHERE name.table_name <> '')
SELECT table_name, children, count(DISTINCT file_name) AS files, count(file_name) AS lines,
       children - count(DISTINCT child) FILTER (child BETWEEN 1 AND children) AS missing,
       files - count(DISTINCT child) FILTER (child BETWEEN 1 AND children) AS surplus,
       coalesce(missing = 0 AND surplus = 0, false) AS complete,
       count(*) OVER (PARTITION BY table_name) - 1 AS other_sets
FROM (VALUES ('customer'), ('customer_address'), ('store_sales'), ('store_returns')) expected(table_name)
  LEFT JOIN chunks USING (table_name)
GROUP BY table_name, children
