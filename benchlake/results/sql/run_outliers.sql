-- uses: measured_runs
WITH centred AS (
  SELECT *, median(bandwidth) OVER (PARTITION BY vm_id, disk_id, workload_id) AS median_bw
  FROM measured_runs QUALIFY count(*) OVER (PARTITION BY vm_id, disk_id, workload_id) >= 5),
spread AS (SELECT *, median(abs(bandwidth - median_bw)) OVER (PARTITION BY vm_id, disk_id, workload_id) AS mad_bw FROM centred)
SELECT id AS run_id, vm_id, disk_id, workload_id, bandwidth, median_bw, mad_bw, (bandwidth - median_bw) / mad_bw AS score, failed
FROM spread
WHERE mad_bw > 0 AND abs(bandwidth - median_bw) > 4.5 * mad_bw
