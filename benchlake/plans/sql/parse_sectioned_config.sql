-- uses: config_lines
WITH kept AS (
  SELECT path, line_no, trim(line, ' ' || chr(9)) AS text, text LIKE '[%]' AS is_title
  FROM config_lines
  WHERE regexp_matches(path, '\.(ini|j2)$') AND text <> '' AND text[1] NOT IN ('#', ';')),
placed AS (
  SELECT *, last_value(CASE WHEN is_title THEN text[2:-2] END IGNORE NULLS) OVER (PARTITION BY path ORDER BY line_no) AS section
  FROM kept)
SELECT path, section, trim(split_part(text, '=', 1), ' ' || chr(9)) AS name,
       arg_max_null(CASE WHEN contains(text, '=') THEN trim(text[instr(text, '=') + 1:], ' ' || chr(9)) END, line_no) AS value,
       max(line_no)::INTEGER AS line_no, count(*) AS entries
FROM placed
WHERE NOT is_title
GROUP BY ALL
