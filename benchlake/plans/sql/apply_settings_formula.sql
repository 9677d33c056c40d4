WITH machines AS (SELECT * FROM vm_types QUALIFY count(*) OVER (PARTITION BY instance_type) = 1),
disks AS (SELECT * FROM disk_types QUALIFY count(*) OVER (PARTITION BY size_gb) = 1)
SELECT host_id, m.id IS NOT NULL AND d.id IS NOT NULL AS matched,
       CASE WHEN matched THEN greatest(least(max_iops, provisioned_iops) // 100, 1) ELSE 64 END AS kernel_queue_depth,
       2 * kernel_queue_depth AS kernel_nr_requests,
       CASE WHEN matched AND disk_size_gb >= 1024 THEN 64 * ncpu ELSE 128 END AS kernel_read_ahead_kb,
       512 AS kernel_max_sectors_kb, 0 AS kernel_wbt_lat_usec
FROM bench_hosts h LEFT JOIN machines m ON m.instance_type = h.instance_type LEFT JOIN disks d ON size_gb = disk_size_gb
