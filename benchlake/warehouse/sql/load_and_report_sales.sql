-- uses: chunk_rows
WITH cleaned AS (
  SELECT * FROM chunk_rows WHERE list_count(own_key) = len(own_key)
  QUALIFY row_number() OVER (PARTITION BY table_name, own_key ORDER BY file_name, line_no) = 1)
SELECT a.fields[4] AS ca_state, count(*) AS lines, count(DISTINCT s.parent_key[1]) AS customers,
       coalesce(sum(s.fields[5]::BIGINT * s.fields[6]::DECIMAL(7, 2)), 0)::DECIMAL(20, 2) AS sales_amt,
       coalesce(sum(r.fields[6]::DECIMAL(7, 2)), 0)::DECIMAL(20, 2) AS returns_amt
FROM cleaned s
  LEFT JOIN cleaned r ON r.table_name = 'store_returns' AND r.own_key = s.own_key
  LEFT JOIN cleaned c ON c.table_name = 'customer' AND c.own_key[1] = s.parent_key[1]
  LEFT JOIN cleaned a ON a.table_name = 'customer_address' AND a.own_key[1] = c.parent_key[1]
WHERE s.table_name = 'store_sales'
GROUP BY ALL
