-- uses: landed_results
WITH members AS (
  SELECT landing_id, field, json_extract_string(index_data, field) AS value, index_data ->> 'kernel_io_scheduler' AS scheduler,
         CASE WHEN field LIKE 'kernel_mqdeadline%' THEN 'mq-deadline' WHEN field LIKE 'kernel_bfq%' THEN 'bfq' END AS owner
  FROM (SELECT *, unnest(['vm_instance_type', 'disk_device', 'kernel_io_scheduler', 'settings', 'workload_id', 'disk_size_gb',
                          'nr_hw_queues', 'kernel_nr_requests', 'kernel_max_sectors_kb', 'kernel_read_ahead_kb',
                          'kernel_queue_depth', 'kernel_wbt_lat_usec', 'kernel_rotational', 'kernel_mqdeadline_fifo_batch',
                          'kernel_mqdeadline_writes_starved', 'kernel_bfq_low_latency']) AS field
        FROM landed_results WHERE index_data IS NOT NULL))
SELECT landing_id, 'not_json' AS rule, 'index_data' AS field FROM landed_results WHERE index_data IS NULL
UNION ALL
SELECT landing_id, 'not_json', 'run_data' FROM landed_results WHERE run_data IS NULL
UNION ALL
SELECT landing_id, 'not_null', field FROM members WHERE value IS NULL AND owner IS NULL AND field <> 'nr_hw_queues'
UNION ALL
SELECT landing_id, 'not_integer', field FROM members
WHERE value IS NOT NULL AND field NOT IN ('vm_instance_type', 'disk_device', 'kernel_io_scheduler')
  AND try_cast(regexp_extract(value, '^[+-]?\d+$') AS INTEGER) IS NULL
UNION ALL
SELECT landing_id, 'scheduler_name', field FROM members
WHERE field = 'kernel_io_scheduler' AND value NOT IN ('none', 'mq-deadline', 'bfq')
UNION ALL
SELECT landing_id, 'option_missing', field FROM members WHERE owner = scheduler AND value IS NULL
UNION ALL
SELECT landing_id, 'option_forbidden', field FROM members
WHERE owner <> scheduler AND scheduler IN ('none', 'mq-deadline', 'bfq') AND value IS NOT NULL
