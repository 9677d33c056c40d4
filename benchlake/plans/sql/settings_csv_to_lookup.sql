-- uses: config_lines
WITH usable AS (
  SELECT regexp_extract(path, '\d+')::BIGINT AS formula_id, line_no,
         [nullif(nullif(field, ''), 'NULL') FOR field IN string_split(line, ',')] AS texts,
         [try_cast(regexp_extract(field, '^[+-]?\d+$') AS INTEGER) FOR field IN texts] AS numbers
  FROM config_lines
  WHERE regexp_full_match(path, 'settings/\d+\.csv') AND line_no > 1 AND len(texts) = 14 AND texts[4] IS NOT NULL)
SELECT formula_id, texts[4] AS vm_disk, count(*) OVER (PARTITION BY formula_id, texts[4]) AS lines,
       texts[1] AS vm_instance_type, numbers[2] AS vm_cpus, numbers[3] AS disk_size_gb,
       numbers[9] AS kernel_nr_requests, numbers[6] AS kernel_max_sectors_kb, numbers[8] AS kernel_read_ahead_kb,
       numbers[7] AS kernel_queue_depth, texts[11] AS kernel_io_scheduler, numbers[10] AS kernel_wbt_lat_usec,
       numbers[5] AS kernel_rotational, numbers[12] AS kernel_mqdeadline_fifo_batch,
       numbers[13] AS kernel_mqdeadline_writes_starved, numbers[14] AS kernel_bfq_low_latency
FROM usable
QUALIFY line_no = max(line_no) OVER (PARTITION BY formula_id, texts[4])
