WITH matched AS (
  SELECT file_id, file_name,
         (SELECT plan_id FROM planned_runs WHERE result_file = file_name AND planned_at <= landed_at
          ORDER BY planned_at DESC, plan_id DESC LIMIT 1) AS plan_id
  FROM (SELECT DISTINCT file_id, file_name, landed_at FROM result_files WHERE play = 'sweep'))
SELECT file_id, file_name,
       CASE WHEN plan_id IS NULL THEN 'unplanned' WHEN h.host_id IS NULL THEN 'unknown_host' ELSE 'indexed' END AS status,
       plan_id, p.host_id, instance_type AS vm_instance_type, disk_size_gb,
       '/dev/disk/azure/scsi1/lun' || lun AS disk_device, workload_id, settings,
       if(plan_id IS NULL, NULL, coalesce(schedtool, false)) AS schedtool, nr_hw_queues, COLUMNS('^kernel_')
FROM matched LEFT JOIN planned_runs p USING (plan_id) LEFT JOIN bench_hosts h ON h.host_id = p.host_id
