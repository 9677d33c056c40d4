-- uses: document_blocks
WITH named AS (
  SELECT id, vm_id, disk_id, workload_id, jobname, sum((block ->> 'bw')::BIGINT) AS bw, count(*) OVER (PARTITION BY id) = 1 AS solo
  FROM document_blocks JOIN runs USING (id)
  WHERE jobname IS NOT NULL AND (block ->> 'bw') IS NOT NULL
  GROUP BY id, vm_id, disk_id, workload_id, jobname)
SELECT vm_id, disk_id, workload_id, jobname, shared_runs, shared_bw, coalesce(solo_runs, 0) AS solo_runs, solo_bw,
       shared_bw / nullif(solo_bw, 0) AS retained
FROM (SELECT vm_id, disk_id, workload_id, jobname, count(*) AS shared_runs, avg(bw) AS shared_bw FROM named WHERE NOT solo GROUP BY ALL)
  LEFT JOIN (SELECT vm_id, disk_id, jobname, count(*) AS solo_runs, avg(bw) AS solo_bw FROM named WHERE solo GROUP BY ALL)
  USING (vm_id, disk_id, jobname)
