-- uses: document_jobs
SELECT id AS run_id, job_no::INTEGER AS job_no, make_timestamp((data ->> 'timestamp')::BIGINT * 1000000) AS run_time,
       job ->> 'jobname' AS jobname, (job ->> 'error')::INTEGER AS error, job ->> '$."job options".rw' AS rw,
       (job ->> '$.read.bw')::BIGINT AS read_bw, (job ->> '$.read.iops')::DOUBLE AS read_iops,
       (job ->> '$.read.io_bytes')::BIGINT AS read_bytes, (job ->> '$.read.clat_ns.mean')::DOUBLE AS read_mean_ns,
       (job ->> '$.write.bw')::BIGINT AS write_bw, (job ->> '$.write.iops')::DOUBLE AS write_iops,
       (job ->> '$.write.io_bytes')::BIGINT AS write_bytes, (job ->> '$.write.clat_ns.mean')::DOUBLE AS write_mean_ns
FROM document_jobs JOIN runs USING (id)
