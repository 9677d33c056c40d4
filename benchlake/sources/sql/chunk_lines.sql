-- Every line with its table, its fields as text or null, and whether it is well-formed.
WITH decoded AS (
  SELECT file_name, line_no,
         nullif(regexp_extract(file_name, '^(customer|customer_address|store_sales|store_returns)_\d+_\d+\.dat$', 1), '') AS table_name,
         regexp_replace(coalesce(array_to_string([chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(raw), '..')], ''), ''), '\|$', '') AS line
  FROM dat_lines),
split AS (
  SELECT *,
         [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
          FOR field IN regexp_extract_all(line || '|', '((?:[^|"]|"[^"]*")*)\|', 1)] AS fields,
         CASE table_name WHEN 'customer' THEN 'btbtttdt' WHEN 'customer_address' THEN 'btttt'
                         WHEN 'store_sales' THEN 'bbbbimm' WHEN 'store_returns' THEN 'bbbbim' END AS kinds
  FROM decoded)
SELECT file_name, line_no, table_name, fields,
       len(replace(line, '"', '')) % 2 = len(line) % 2 AND len(fields) = len(kinds) AND list_bool_and(list_transform(fields,
         lambda field, i: field IS NULL OR CASE kinds[i]
           WHEN 'b' THEN regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL
           WHEN 'i' THEN regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS INTEGER) IS NOT NULL
           WHEN 'm' THEN regexp_full_match(field, '[+-]?\d*(\.\d{0,2}0*)?') AND try_cast(field AS DECIMAL(7, 2)) IS NOT NULL
           WHEN 'd' THEN regexp_full_match(field, '\d{4}-\d\d-\d\d') AND try_cast(field AS DATE) IS NOT NULL
           ELSE true END)) AS well_formed
FROM split
