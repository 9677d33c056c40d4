-- uses: measured_runs
SELECT *, stddev_bw / nullif(mean_bw, 0) AS variation, coalesce(variation > 0.05, false) AS noisy
FROM (SELECT min(id) AS first_run_id, vm_id, disk_id, workload_id, count(*) AS measurements,
             avg(bandwidth) AS mean_bw, stddev_samp(bandwidth) AS stddev_bw
      FROM (SELECT vm_id, disk_id, workload_id, config, data, bandwidth, min(id) AS id FROM measured_runs GROUP BY ALL)
      GROUP BY vm_id, disk_id, workload_id, config)
WHERE measurements >= 2
