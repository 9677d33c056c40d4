WITH files AS (SELECT DISTINCT landing_id, regexp_replace(file_name, '-\d+\.json$', '') AS host_name, landed_at FROM run_staging),
marked AS (
  SELECT *, landed_at > lag(landed_at) OVER (PARTITION BY host_name ORDER BY landed_at) + INTERVAL 30 MINUTE AS opens FROM files)
SELECT host_name, min(landed_at) AS started_at, max(landed_at) AS ended_at, count(*) AS files
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY host_name ORDER BY landed_at) AS sweep FROM marked)
GROUP BY host_name, sweep
