SELECT landing_id, (SELECT coalesce(max(id), 0) FROM runs) + row_number() OVER (ORDER BY landed_at, landing_id) AS run_id
FROM (SELECT DISTINCT landing_id, landed_at FROM run_staging)
