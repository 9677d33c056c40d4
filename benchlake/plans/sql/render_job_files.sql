-- uses: listed_machines
WITH joined AS (
  SELECT host_id, body, trunc(ncpu)::INTEGER AS cpus,
         [trim(name, ' ' || chr(9)) FOR name IN regexp_extract_all(body, '(?s)\{\{(.*?)\}\}', 1)] AS names,
         list_contains(names, 'fio_ncpu|int - 1') AS needs_cpus,
         [name FOR name IN names
          IF NOT regexp_full_match(name, 'fio_(write_job[12]|read_job[34])_data_filename|fio_ncpu\|int - 1')] AS unknown
  FROM bench_hosts
    LEFT JOIN config_files ON path = 'workloads/' || workload_id || '_' || workload_size || '.j2'
    LEFT JOIN listed_machines USING (instance_type))
SELECT host_id,
       CASE WHEN body IS NULL THEN 'no_template' WHEN len(unknown) > 0 OR needs_cpus AND cpus IS NULL THEN 'unresolved'
            WHEN needs_cpus AND cpus < 2 THEN 'no_workers' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN regexp_replace(
              regexp_replace(body, '\{\{[ \t]*fio_(\w+)_filename[ \t]*\}\}', '\1', 'g'),
              '\{\{[ \t]*fio_ncpu\|int - 1[ \t]*\}\}', coalesce(cpus - 1, 0)::VARCHAR, 'g') END AS job_text
FROM joined
