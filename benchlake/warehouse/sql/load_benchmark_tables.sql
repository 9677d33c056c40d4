-- uses: chunk_lines
SELECT file_name, table_name,
       CASE WHEN table_name IS NULL THEN 'skipped' WHEN bad > 0 THEN 'rejected' ELSE 'loaded' END AS status, lines,
       CASE WHEN table_name IS NOT NULL THEN bad END AS bad_lines,
       CASE WHEN status = 'loaded' THEN lines ELSE 0 END AS rows_loaded,
       CASE WHEN status = 'loaded' THEN empty ELSE 0 END AS null_fields
FROM (SELECT file_name, table_name, count(*) AS lines, count(*) FILTER (NOT well_formed) AS bad,
             sum(len(fields) - list_count(fields))::BIGINT AS empty
      FROM chunk_lines GROUP BY ALL)
