-- uses: listed_machines, listed_defaults
WITH typed AS (
  SELECT instance_type, try_cast(trunc(COLUMNS('^(ncpu|memory_gib|max_iops|max_tput_mbps)$')) AS INTEGER),
         try_cast(regexp_extract(COLUMNS('^default_(max|nr|read|queue)'), '^[+-]?\d+$') AS INTEGER),
         default_scheduler,
         try_cast(regexp_extract(default_wbt_lat_usec, '^[+-]?\d+$') AS INTEGER) AS default_wbt_lat_usec
  FROM listed_machines LEFT JOIN listed_defaults USING (instance_type)),
checked AS (
  SELECT *, default_scheduler IS NOT NULL
            AND ncpu::BIGINT + memory_gib + max_iops + max_tput_mbps + default_max_sectors_kb + default_nr_requests
                + default_read_ahead_kb + default_queue_depth + default_wbt_lat_usec IS NOT NULL AS accepted
  FROM typed)
SELECT instance_type,
       CASE WHEN accepted THEN row_number() OVER (PARTITION BY accepted ORDER BY instance_type) END AS id,
       accepted, * EXCLUDE (instance_type, accepted)
FROM checked
