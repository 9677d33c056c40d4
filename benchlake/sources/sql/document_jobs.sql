-- The jobs of each stored document.
SELECT id, generate_subscripts(jobs, 1) AS job_no, unnest(jobs) AS job
FROM (SELECT id, json_extract(data, '$.jobs[*]') AS jobs FROM runs)
