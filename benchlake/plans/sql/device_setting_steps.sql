-- uses: keyed_settings_plan
WITH writes AS (
  SELECT host_id, unnest([
    {place: 1, attribute: 'queue/wbt_lat_usec', value: kernel_wbt_lat_usec::TEXT},
    {place: 2, attribute: 'queue/scheduler', value: kernel_io_scheduler},
    {place: 3, attribute: 'queue/iosched/fifo_batch', value: kernel_mqdeadline_fifo_batch::TEXT},
    {place: 4, attribute: 'queue/iosched/writes_starved', value: kernel_mqdeadline_writes_starved::TEXT},
    {place: 5, attribute: 'queue/iosched/low_latency', value: kernel_bfq_low_latency::TEXT},
    {place: 6, attribute: 'queue/nr_requests', value: kernel_nr_requests::TEXT},
    {place: 7, attribute: 'queue/rotational', value: kernel_rotational::TEXT},
    {place: 8, attribute: 'queue/max_sectors_kb', value: kernel_max_sectors_kb::TEXT},
    {place: 9, attribute: 'queue/read_ahead_kb', value: kernel_read_ahead_kb::TEXT},
    {place: 10, attribute: 'device/queue_depth', value: kernel_queue_depth::TEXT}], recursive := true)
  FROM keyed_settings_plan
  WHERE valid)
SELECT host_id, row_number() OVER (PARTITION BY host_id ORDER BY place)::INTEGER AS step, attribute, value
FROM writes
WHERE value IS NOT NULL
