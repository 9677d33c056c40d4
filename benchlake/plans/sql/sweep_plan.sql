-- uses: valid_settings_grid
SELECT * EXCLUDE (host_name), host_name || '-' || position || '.json' AS result_file
FROM (SELECT host_id, host_name, COLUMNS('^kernel_'),
             row_number() OVER (PARTITION BY host_id
               ORDER BY kernel_nr_requests, kernel_max_sectors_kb, kernel_read_ahead_kb, kernel_queue_depth, kernel_wbt_lat_usec,
                        kernel_rotational, kernel_io_scheduler, kernel_mqdeadline_fifo_batch, kernel_mqdeadline_writes_starved,
                        kernel_bfq_low_latency)::INTEGER AS position
      FROM bench_hosts JOIN valid_settings_grid USING (agenda))
