-- uses: run_outcomes
SELECT id AS run_id, vm_id, disk_id, workload_id, make_timestamp(epoch_seconds * 1000000) AS run_time, bandwidth,
       count(*) OVER same - 1 AS superseded
FROM run_outcomes
WINDOW same AS (PARTITION BY vm_id, disk_id, workload_id, config)
QUALIFY row_number() OVER (same ORDER BY epoch_seconds DESC NULLS LAST, id DESC) = 1
