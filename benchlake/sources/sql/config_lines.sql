-- The lines of the hand-kept files.
SELECT path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (SELECT path, regexp_split_to_array(body, '\r?\n') AS lines FROM config_files)
