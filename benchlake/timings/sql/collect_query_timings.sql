SELECT session_id, file_name, row_number() OVER (PARTITION BY session_id, file_name ORDER BY line_no)::INTEGER AS statement_no,
       split_part(file_name, '.', 1)::INTEGER AS query_no, revision, scale_gb,
       CASE WHEN regexp_full_match(rest, '\d+(\.\d+)?') THEN rest::DOUBLE END AS elapsed_ms
FROM (SELECT DISTINCT *, regexp_replace(regexp_replace(line, 'Time:\s*', ''), '(?s)\s*ms\b.*', '') AS rest
      FROM timing_logs
      WHERE regexp_full_match(file_name, '\d{1,9}\.out') AND contains(line, 'Time: '))
