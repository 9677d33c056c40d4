-- uses: measured_runs, listed_formulas
WITH contested AS (
  SELECT *, max(speed) OVER setup AS best
  FROM (SELECT vm_id, disk_id, workload_id, settings AS formula_id, avg(bandwidth) AS speed FROM measured_runs GROUP BY ALL)
  WINDOW setup AS (PARTITION BY vm_id, disk_id, workload_id)
  QUALIFY count(*) OVER setup >= 2 AND best > 0)
SELECT formula_id, description, count(*) AS setups, count(*) FILTER (speed = best) AS wins, avg(speed / best) AS mean_share
FROM contested LEFT JOIN listed_formulas USING (formula_id)
GROUP BY ALL
