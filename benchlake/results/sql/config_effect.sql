-- uses: measured_runs
SELECT vm_id, disk_id, workload_id, grouping(kernel_io_scheduler, kernel_read_ahead_kb, kernel_queue_depth)::INTEGER AS level,
       kernel_io_scheduler, kernel_read_ahead_kb, kernel_queue_depth,
       count(*) AS runs, avg(bandwidth) AS mean_bw, min(bandwidth) AS min_bw, max(bandwidth) AS max_bw
FROM measured_runs
GROUP BY vm_id, disk_id, workload_id, CUBE (kernel_io_scheduler, kernel_read_ahead_kb, kernel_queue_depth)
