-- Every run with what its document says about it as a whole.
-- uses: document_blocks
SELECT runs.*, bandwidth, iops, coalesce(failed, false) AS failed, (data ->> 'timestamp')::BIGINT AS epoch_seconds,
       struct_pack(kernel_nr_requests, kernel_max_sectors_kb, kernel_read_ahead_kb, kernel_queue_depth,
                   kernel_io_scheduler, kernel_wbt_lat_usec, kernel_rotational, kernel_mqdeadline_fifo_batch,
                   kernel_mqdeadline_writes_starved, kernel_bfq_low_latency) AS config
FROM runs
  LEFT JOIN (SELECT id, sum((block ->> 'bw')::BIGINT)::BIGINT AS bandwidth, sum((block ->> 'iops')::DOUBLE) AS iops,
                    bool_or(error <> 0) AS failed
             FROM document_blocks GROUP BY id) USING (id)
