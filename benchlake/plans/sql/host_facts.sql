-- uses: listed_machines, listed_disks, listed_defaults
SELECT host_id, m.instance_type IS NOT NULL AS known_type, ncpu, memory_gib, max_iops AS uncached_iops,
       coalesce(try_cast(trunc(try_cast(COLUMNS('^default_(max|nr|read|queue)') AS DOUBLE)) AS INTEGER), 0),
       default_scheduler,
       coalesce(try_cast(trunc(try_cast(default_wbt_lat_usec AS DOUBLE)) AS INTEGER), 0) AS default_wbt_lat_usec,
       d.entry ->> 'size' AS disk_tier, trunc(provisioned_iops)::INTEGER AS disk_iops,
       trunc(provisioned_tput_mbps)::INTEGER AS disk_bw_mbps, '/dev/disk/azure/scsi1/lun' || lun AS device, caching
FROM bench_hosts h
  LEFT JOIN listed_machines m ON m.instance_type = h.instance_type
  LEFT JOIN listed_defaults k ON k.instance_type = h.instance_type
  LEFT JOIN listed_disks d ON size_key = disk_size_gb::VARCHAR
