-- uses: relative_settings
SELECT workload_id, setting, value, count(*) AS runs, count(DISTINCT (vm_id, disk_id)) AS setups, avg(relative) AS mean_relative
FROM relative_settings
GROUP BY ALL
