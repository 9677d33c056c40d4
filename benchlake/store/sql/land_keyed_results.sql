-- uses: keyed_settings_plan, listed_formulas
WITH files AS (
  SELECT DISTINCT file_id, body,
         (SELECT min(host_id) FROM bench_hosts WHERE host_name || '-' || formula_id || '.json' = file_name) AS host_id
  FROM result_files WHERE play = 'keyed'),
found AS (
  SELECT *, (SELECT min(id) FROM vm_types v WHERE v.instance_type = h.instance_type HAVING count(*) = 1) AS vm_id,
         (SELECT min(id) FROM disk_types WHERE size_gb = disk_size_gb HAVING count(*) = 1) AS disk_id
  FROM files LEFT JOIN bench_hosts h USING (host_id) LEFT JOIN keyed_settings_plan USING (host_id)),
judged AS (
  SELECT *, CASE WHEN host_id IS NULL THEN 'unplanned'
                 WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                 WHEN instance_type || disk_size_gb || lun || workload_id IS NULL THEN 'missing_value'
                 WHEN vm_id IS NULL THEN 'unknown_vm'
                 WHEN disk_id IS NULL THEN 'unknown_disk'
                 WHEN formula_id NOT IN (SELECT formula_id FROM listed_formulas) THEN 'unknown_formula'
                 WHEN NOT valid THEN 'bad_scheduler' END AS reason
  FROM found),
accepted AS (
  SELECT file_id, vm_id, disk_id, formula_id AS settings, workload_id, '/dev/disk/azure/scsi1/lun' || lun AS disk_device,
         false AS schedtool, 1 AS nr_hw_queues, COLUMNS('^kernel_')
  FROM judged WHERE reason IS NULL)
SELECT * FROM (SELECT file_id, host_id, reason FROM judged) LEFT JOIN accepted USING (file_id)
