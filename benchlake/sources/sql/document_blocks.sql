-- The read and the write block of each job.
-- uses: document_jobs
SELECT id, job_no, job ->> 'jobname' AS jobname, (job ->> 'error')::BIGINT AS error, direction,
       json_extract(job, '$.' || direction) AS block
FROM (SELECT *, unnest(['read', 'write']) AS direction FROM document_jobs)
