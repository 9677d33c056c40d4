-- The kernel defaults file as text, one row per section.
-- uses: parse_sectioned_config
SELECT section AS instance_type,
       max(value) FILTER (name = 'default_max_sectors_kb') AS default_max_sectors_kb,
       max(value) FILTER (name = 'default_nr_requests') AS default_nr_requests,
       max(value) FILTER (name = 'default_read_ahead_kb') AS default_read_ahead_kb,
       max(value) FILTER (name = 'default_queue_depth') AS default_queue_depth,
       max(value) FILTER (name = 'default_scheduler') AS default_scheduler,
       max(value) FILTER (name = 'default_wbt_lat_usec') AS default_wbt_lat_usec
FROM parse_sectioned_config
WHERE path = 'limits/instance_defaults.ini'
GROUP BY section
