-- uses: settings_csv_to_lookup
WITH hosts AS (
  SELECT host_id, formula_id, instance_type || '_' || disk_size_gb AS settings_key,
         CASE WHEN json_valid(play_vars) THEN play_vars END AS variables,
         [try_cast(regexp_extract(json_extract_string(variables, 'disk_kernel_' || name), '^[+-]?\d+$') AS INTEGER)
          FOR name IN ['nr_requests', 'max_sectors_kb', 'read_ahead_kb', 'queue_depth', 'wbt_lat_usec', 'rotational',
                       'mqdeadline_fifo_batch', 'mqdeadline_writes_starved', 'bfq_low_latency']] AS play
  FROM bench_hosts),
layered AS (
  SELECT h.*, s.* EXCLUDE (formula_id),
         coalesce(kernel_io_scheduler, nullif(nullif(variables ->> 'disk_kernel_io_scheduler', ''), 'NULL'), 'none') AS scheduler
  FROM hosts h LEFT JOIN settings_csv_to_lookup s ON s.formula_id = h.formula_id AND s.vm_disk = h.settings_key)
SELECT host_id, settings_key, vm_disk IS NOT NULL AS found, scheduler IN ('none', 'mq-deadline', 'bfq') AS valid,
       coalesce(kernel_nr_requests, play[1], 128) AS kernel_nr_requests,
       coalesce(kernel_max_sectors_kb, play[2], 512) AS kernel_max_sectors_kb,
       coalesce(kernel_read_ahead_kb, play[3], 128) AS kernel_read_ahead_kb,
       coalesce(kernel_queue_depth, play[4], 64) AS kernel_queue_depth,
       scheduler AS kernel_io_scheduler,
       coalesce(kernel_wbt_lat_usec, play[5], 0) AS kernel_wbt_lat_usec,
       coalesce(kernel_rotational, play[6], 1) AS kernel_rotational,
       CASE WHEN scheduler = 'mq-deadline' THEN coalesce(kernel_mqdeadline_fifo_batch, play[7], 16) END AS kernel_mqdeadline_fifo_batch,
       CASE WHEN scheduler = 'mq-deadline' THEN coalesce(kernel_mqdeadline_writes_starved, play[8], 2) END AS kernel_mqdeadline_writes_starved,
       CASE WHEN scheduler = 'bfq' THEN coalesce(kernel_bfq_low_latency, play[9], 1) END AS kernel_bfq_low_latency
FROM layered
