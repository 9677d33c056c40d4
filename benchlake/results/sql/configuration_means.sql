-- Per setup and configuration: its first run, its mean bandwidth, and its settings as a list of text.
-- uses: measured_runs
SELECT vm_id, disk_id, workload_id, [*COLUMNS('^kernel_[^i]')] AS numbers, kernel_io_scheduler AS scheduler,
       min(id) AS id, avg(bandwidth) AS speed
FROM measured_runs
GROUP BY ALL
