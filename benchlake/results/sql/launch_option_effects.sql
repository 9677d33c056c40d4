-- uses: measured_runs
WITH compared AS (
  SELECT *, avg(bandwidth) OVER (PARTITION BY vm_id, disk_id, workload_id) AS setup_bw FROM measured_runs),
options AS (
  SELECT *, 'nr_hw_queues' AS setting, nr_hw_queues::TEXT AS value FROM compared
  UNION ALL
  SELECT *, 'schedtool', coalesce(schedtool, false)::TEXT FROM compared)
SELECT workload_id, setting, value, count(*) AS runs, count(DISTINCT (vm_id, disk_id)) AS setups,
       avg(bandwidth / setup_bw) AS mean_relative
FROM options
WHERE value IS NOT NULL AND setup_bw <> 0
GROUP BY ALL
