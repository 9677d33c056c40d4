-- uses: listed_machines
SELECT host_id, floor(trunc(memory_gib * 1073741824 * 0.8::DOUBLE) / 2097152)::BIGINT + 1 AS huge_pages,
       trunc(ncpu)::INTEGER - 1 AS workers, coalesce(workers >= 1, false) AS runnable
FROM bench_hosts LEFT JOIN listed_machines USING (instance_type)
