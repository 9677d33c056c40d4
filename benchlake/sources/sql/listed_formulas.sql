-- The formula file; the last line of a repeated id counts.
-- uses: config_lines
SELECT regexp_extract(line, '^"?(\d+)"?', 1)::BIGINT AS formula_id,
       arg_max_null(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END, line_no) AS description
FROM (SELECT *, regexp_extract(line, '^[^,]*,("(?:[^"]|"")*"|[^,]*)', 1) AS field FROM config_lines)
WHERE path = 'formula.csv' AND regexp_matches(line, '^"?\d+"?(,|$)')
GROUP BY ALL
