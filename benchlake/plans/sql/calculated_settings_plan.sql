WITH printed AS (
  SELECT host_id, host_name, CASE WHEN json_valid(calc_stdout) THEN calc_stdout END AS output,
         json_type(output) IS NOT DISTINCT FROM 'OBJECT' AS ok,
         [try_cast(regexp_extract(json_extract_string(output, name), '^[+-]?\d+$') AS INTEGER)
          FOR name IN ['nr_requests', 'max_sectors_kb', 'read_ahead_kb', 'queue_depth', 'wbt_lat_usec']] AS given
  FROM bench_hosts WHERE calc_stdout IS NOT NULL)
SELECT host_id, ok, CASE WHEN ok THEN list_count(given)::INTEGER END AS from_script, host_name || '-19.json' AS result_file,
       CASE WHEN ok THEN coalesce(given[1], 128) END AS kernel_nr_requests,
       CASE WHEN ok THEN coalesce(given[2], 512) END AS kernel_max_sectors_kb,
       CASE WHEN ok THEN coalesce(given[3], 128) END AS kernel_read_ahead_kb,
       CASE WHEN ok THEN coalesce(given[4], 64) END AS kernel_queue_depth,
       CASE WHEN ok THEN 'mq-deadline' END AS kernel_io_scheduler,
       CASE WHEN ok THEN coalesce(given[5], 0) END AS kernel_wbt_lat_usec,
       CASE WHEN ok THEN 0 END AS kernel_rotational,
       CASE WHEN ok THEN 16 END AS kernel_mqdeadline_fifo_batch,
       CASE WHEN ok THEN 2 END AS kernel_mqdeadline_writes_starved,
       NULL::INTEGER AS kernel_bfq_low_latency
FROM printed
