-- uses: measured_runs
SELECT vm_id, disk_id, workload_id, id AS best_run_id, bandwidth AS best_bw, settings, count(*) OVER setup AS runs_seen
FROM measured_runs
WHERE NOT failed
WINDOW setup AS (PARTITION BY vm_id, disk_id, workload_id)
QUALIFY row_number() OVER (setup ORDER BY bandwidth DESC, id) = 1
