-- Each set value of each run, with the run's bandwidth over the mean of its setup.
-- uses: measured_runs
FROM (SELECT id, vm_id, disk_id, workload_id, COLUMNS('^kernel_')::VARCHAR,
             bandwidth / avg(bandwidth) OVER setup AS relative
      FROM measured_runs
      WINDOW setup AS (PARTITION BY vm_id, disk_id, workload_id)
      QUALIFY avg(bandwidth) OVER setup <> 0)
UNPIVOT (value FOR setting IN (COLUMNS('^kernel_')))
