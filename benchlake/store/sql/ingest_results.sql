-- uses: landed_results, constraint_violations, listed_formulas
WITH looked_up AS (
  SELECT l.*, (SELECT list(rule) FROM constraint_violations c WHERE c.landing_id = l.landing_id) AS rules,
         (SELECT min(id) FROM vm_types WHERE instance_type = (index_data ->> 'vm_instance_type') HAVING count(*) = 1) AS vm_id,
         (SELECT min(id) FROM disk_types WHERE size_gb = try_cast(index_data ->> 'disk_size_gb' AS INTEGER) HAVING count(*) = 1) AS disk_id
  FROM landed_results l),
judged AS (
  SELECT *,
         CASE WHEN list_contains(rules, 'not_json') THEN 'bad_json'
              WHEN list_contains(rules, 'not_integer') THEN 'bad_value'
              WHEN list_contains(rules, 'not_null') THEN 'missing_value'
              WHEN vm_id IS NULL THEN 'unknown_vm'
              WHEN disk_id IS NULL THEN 'unknown_disk'
              WHEN try_cast(index_data ->> 'settings' AS BIGINT) NOT IN (SELECT formula_id FROM listed_formulas) THEN 'unknown_formula'
              WHEN len(rules) > 0 THEN 'bad_scheduler' END AS reason
  FROM looked_up)
SELECT landing_id, reason, CASE WHEN reason IS NULL THEN vm_id END AS vm_id, CASE WHEN reason IS NULL THEN disk_id END AS disk_id,
       CASE WHEN reason IS NULL THEN (stored -> 'schedtool')::VARCHAR IS NOT DISTINCT FROM 'true' END AS schedtool,
       (stored ->> 'settings')::BIGINT AS settings,
       (stored ->> 'workload_id')::BIGINT AS workload_id,
       stored ->> 'disk_device' AS disk_device,
       (stored ->> 'nr_hw_queues')::INTEGER AS nr_hw_queues,
       (stored ->> 'kernel_nr_requests')::INTEGER AS kernel_nr_requests,
       (stored ->> 'kernel_max_sectors_kb')::INTEGER AS kernel_max_sectors_kb,
       (stored ->> 'kernel_read_ahead_kb')::INTEGER AS kernel_read_ahead_kb,
       (stored ->> 'kernel_queue_depth')::INTEGER AS kernel_queue_depth,
       stored ->> 'kernel_io_scheduler' AS kernel_io_scheduler,
       (stored ->> 'kernel_wbt_lat_usec')::INTEGER AS kernel_wbt_lat_usec,
       (stored ->> 'kernel_rotational')::INTEGER AS kernel_rotational,
       (stored ->> 'kernel_mqdeadline_fifo_batch')::INTEGER AS kernel_mqdeadline_fifo_batch,
       (stored ->> 'kernel_mqdeadline_writes_starved')::INTEGER AS kernel_mqdeadline_writes_starved,
       (stored ->> 'kernel_bfq_low_latency')::INTEGER AS kernel_bfq_low_latency
FROM (SELECT *, CASE WHEN reason IS NULL THEN index_data END AS stored FROM judged)
