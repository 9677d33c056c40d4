-- uses: document_jobs
WITH costs AS (
  SELECT id, (job ->> 'usr_cpu')::DOUBLE AS usr_cpu, (job ->> 'sys_cpu')::DOUBLE AS sys_cpu,
         greatest((job ->> '$.read.runtime')::BIGINT, (job ->> '$.write.runtime')::BIGINT) AS runtime,
         list_sum([(job ->> '$.read.total_ios')::BIGINT, (job ->> '$.write.total_ios')::BIGINT]) AS requests
  FROM document_jobs
  WHERE coalesce((job ->> 'error')::BIGINT, 0) = 0)
SELECT vm_id, workload_id, kernel_io_scheduler, count(*) AS jobs, sum(requests)::BIGINT AS ios,
       10 * sum(usr_cpu * runtime) / ios AS user_us_per_io, 10 * sum(sys_cpu * runtime) / ios AS system_us_per_io
FROM costs JOIN runs USING (id)
WHERE requests > 0 AND runtime > 0 AND usr_cpu IS NOT NULL AND sys_cpu IS NOT NULL
GROUP BY vm_id, workload_id, kernel_io_scheduler
