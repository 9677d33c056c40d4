-- uses: parse_sectioned_config, listed_machines
WITH options AS (
  SELECT job.path, job.section, job.line_no, entry.name,
         arg_max(coalesce(entry.value, ''), entry.section <> 'global') AS value
  FROM (SELECT path, section, min(line_no) AS line_no FROM parse_sectioned_config WHERE section <> 'global' GROUP BY ALL) job
    JOIN parse_sectioned_config entry ON entry.path = job.path AND entry.section IN (job.section, 'global')
  GROUP BY ALL),
jobs AS (
  SELECT path, section, line_no, map(list(name), list(value)) AS option FROM options GROUP BY ALL),
host_jobs AS (
  SELECT host_id, disk_size_gb, section, replace(option['filename'], ' ', '') AS filename,
         count(*) FILTER (option['stonewall'] <> '0' OR option['wait_for_previous'] <> '0')
           OVER (PARTITION BY host_id ORDER BY line_no) AS phase,
         if(option['numjobs'] LIKE '%fio_ncpu|int - 1%', if(ncpu >= 1, trunc(ncpu)::BIGINT - 1, NULL),
            try_cast(coalesce(option['numjobs'], '1') AS UINTEGER)) AS clones,
         try_cast(rtrim(option['runtime'], 'smhd') AS BIGINT)
           * CASE option['runtime'][-1] WHEN 'm' THEN 60 WHEN 'h' THEN 3600 WHEN 'd' THEN 86400 ELSE 1 END AS seconds,
         rtrim(lower(coalesce(option['filesize'], option['size'])), 'ib') AS size,
         (try_cast(rtrim(size, 'kmgtp') AS BIGINT) << 10 * instr('kmgtp', size[-1]))
           * CASE WHEN option['filesize'] IS NULL THEN 1
                  WHEN filename IS NULL THEN try_cast(coalesce(option['nrfiles'], '1') AS UINTEGER)
                  ELSE len(string_split(filename, ':')) END AS bytes
  FROM bench_hosts
    JOIN jobs ON path = 'workloads/' || workload_id || '_' || workload_size || '.j2'
    LEFT JOIN listed_machines USING (instance_type)),
charged AS (
  SELECT *, CASE WHEN filename IS NULL THEN bytes * clones
                 WHEN row_number() OVER (PARTITION BY host_id, filename ORDER BY size IS NULL, bytes DESC NULLS FIRST) = 1
                 THEN bytes ELSE 0 END AS charge,
         if(row_number() OVER (PARTITION BY host_id, phase ORDER BY seconds DESC NULLS FIRST) = 1, seconds, 0) AS waited
  FROM host_jobs)
SELECT host_id, count(*) AS jobs, if(count(clones) = count(*), sum(clones), NULL)::BIGINT AS processes,
       if(count(waited) = count(*), sum(waited), NULL)::BIGINT AS runtime_s,
       if(count(charge) = count(*), sum(charge), NULL)::BIGINT AS needed_bytes,
       needed_bytes <= disk_size_gb::BIGINT * 1073741824 AS fits
FROM charged
GROUP BY host_id, disk_size_gb
