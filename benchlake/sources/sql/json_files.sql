-- The hand-kept files that are one JSON object.
SELECT path, body
FROM config_files
WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
