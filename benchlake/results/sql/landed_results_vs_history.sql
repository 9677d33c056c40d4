-- uses: landed_results, measured_runs
WITH landed AS (
  SELECT landing_id, index_data ->> 'vm_instance_type' AS instance_type,
         try_cast(regexp_extract(index_data ->> 'disk_size_gb', '^[+-]?\d+$') AS INTEGER) AS size_gb,
         try_cast(regexp_extract(index_data ->> 'workload_id', '^[+-]?\d+$') AS INTEGER) AS workload_id,
         list_sum((json_extract_string(run_data, '$.jobs[*].read.bw') || json_extract_string(run_data, '$.jobs[*].write.bw'))::BIGINT[])::BIGINT AS bandwidth
  FROM landed_results WHERE index_data IS NOT NULL),
history AS (
  SELECT instance_type, size_gb, workload_id, count(*) AS runs, max(bandwidth) AS best_bw, median(bandwidth) AS median_bw
  FROM measured_runs JOIN vm_types v ON v.id = vm_id JOIN disk_types d ON d.id = disk_id
  GROUP BY ALL)
SELECT landing_id, bandwidth, coalesce(runs, 0) AS history_runs, best_bw, median_bw,
       CASE WHEN runs IS NULL THEN 'no_history' WHEN bandwidth > best_bw THEN 'record'
            WHEN bandwidth * 2 < median_bw THEN 'slow' ELSE 'usual' END AS verdict
FROM landed LEFT JOIN history USING (instance_type, size_gb, workload_id)
WHERE bandwidth IS NOT NULL
