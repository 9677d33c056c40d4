-- The distinct log lines that hold a statement's time.
SELECT DISTINCT *, split_part(file_name, '.', 1)::INTEGER AS query_no,
       regexp_extract(line, '^Time: ([0-9.]+) ms', 1)::DECIMAL(24, 9) AS elapsed
FROM timing_logs
WHERE regexp_full_match(file_name, '\d{1,9}\.out') AND regexp_matches(line, '^Time: \d+(\.\d+)? ms')
