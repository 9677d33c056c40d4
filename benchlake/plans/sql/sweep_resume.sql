-- uses: valid_settings_grid
WITH planned AS (
  SELECT host_id, instance_type, disk_size_gb, workload_id, [*COLUMNS('^kernel_[^i]')]::VARCHAR || kernel_io_scheduler AS config
  FROM bench_hosts JOIN valid_settings_grid USING (agenda)),
stored AS (
  SELECT DISTINCT instance_type, size_gb AS disk_size_gb, workload_id,
         [*COLUMNS('^kernel_[^i]')]::VARCHAR || kernel_io_scheduler AS config, true AS found
  FROM runs JOIN vm_types v ON v.id = vm_id JOIN disk_types d ON d.id = disk_id)
SELECT host_id, count(config) AS planned, count(found) AS done, count(config) - count(found) AS pending
FROM (SELECT host_id FROM bench_hosts WHERE agenda IS NOT NULL)
  LEFT JOIN planned USING (host_id) LEFT JOIN stored USING (instance_type, disk_size_gb, workload_id, config)
GROUP BY host_id
