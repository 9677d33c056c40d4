-- uses: configuration_means
WITH pairs AS (
  SELECT a.numbers AS low, b.numbers AS high, a.speed AS from_bw, b.speed AS to_bw,
         [i FOR i IN range(1, 10) IF a.numbers[i] IS DISTINCT FROM b.numbers[i]] AS differing
  FROM configuration_means a JOIN configuration_means b USING (vm_id, disk_id, workload_id, scheduler)
  WHERE a.speed > 0 AND b.speed > 0)
SELECT 'kernel_' || ['nr_requests', 'max_sectors_kb', 'read_ahead_kb', 'queue_depth', 'wbt_lat_usec', 'rotational',
                     'mqdeadline_fifo_batch', 'mqdeadline_writes_starved', 'bfq_low_latency'][differing[1]] AS setting,
       low[differing[1]] AS from_value, high[differing[1]] AS to_value,
       count(*) AS pairs, count(*) FILTER (to_bw > from_bw) AS improved, geomean(to_bw / from_bw) AS speed_ratio
FROM pairs
WHERE len(differing) = 1 AND low[differing[1]] < high[differing[1]]
GROUP BY ALL
