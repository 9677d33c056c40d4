-- uses: measured_runs
SELECT vm_id, disk_id, workload_id, config.*, runs, mean_bw,
       count(*) OVER (PARTITION BY vm_id, disk_id, workload_id) AS configs_tried, lead(mean_bw) OVER fastest AS runner_up_bw
FROM (SELECT vm_id, disk_id, workload_id, config, count(*) AS runs, avg(bandwidth) AS mean_bw, min(id) AS first_id
      FROM measured_runs WHERE NOT failed GROUP BY ALL)
WINDOW fastest AS (PARTITION BY vm_id, disk_id, workload_id ORDER BY mean_bw DESC, first_id)
QUALIFY row_number() OVER fastest = 1
