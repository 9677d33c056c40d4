-- uses: measured_runs
WITH compared AS (
  SELECT r.id AS run_id, vm_id, disk_id, workload_id,
         kernel_nr_requests::BIGINT - default_nr_requests AS delta_nr_requests,
         kernel_max_sectors_kb::BIGINT - default_max_sectors_kb AS delta_max_sectors_kb,
         kernel_read_ahead_kb::BIGINT - default_read_ahead_kb AS delta_read_ahead_kb,
         kernel_queue_depth::BIGINT - default_queue_depth AS delta_queue_depth,
         kernel_wbt_lat_usec::BIGINT - default_wbt_lat_usec AS delta_wbt_lat_usec,
         kernel_io_scheduler <> default_scheduler AS scheduler_changed, bandwidth
  FROM measured_runs r JOIN vm_types v ON v.id = vm_id)
SELECT * EXCLUDE (vm_id, disk_id, workload_id), bandwidth / nullif(default_bw, 0) AS speedup
FROM compared
  LEFT JOIN (SELECT vm_id, disk_id, workload_id, avg(bandwidth) AS default_bw
             FROM compared WHERE COLUMNS('^delta_') = 0 AND NOT scheduler_changed GROUP BY ALL) USING (vm_id, disk_id, workload_id)
