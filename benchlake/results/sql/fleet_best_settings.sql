-- uses: measured_runs
WITH candidates AS (
  SELECT instance_type, workload_id, size_gb, config, avg(bandwidth) AS mean_bw, min(r.id) AS first_id
  FROM measured_runs r JOIN vm_types v ON v.id = vm_id JOIN disk_types d ON d.id = disk_id
  WHERE NOT failed
  GROUP BY ALL)
SELECT host_id, size_gb AS measured_size_gb, mean_bw, config.*
FROM bench_hosts h
  LEFT JOIN candidates c ON c.instance_type = h.instance_type AND c.workload_id = h.workload_id AND disk_size_gb IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY host_id ORDER BY abs(size_gb::BIGINT - disk_size_gb), size_gb, mean_bw DESC, first_id) = 1
