-- uses: listed_machines
WITH source AS (
  SELECT * FROM (SELECT instance_type, try_cast(trunc(COLUMNS('^(ncpu|memory_gib|max_iops|max_tput_mbps)$')) AS INTEGER) FROM listed_machines)
  WHERE COLUMNS(*) IS NOT NULL)
SELECT v.id, s.*,
       CASE WHEN (v.ncpu, v.memory_gib, v.max_iops, v.max_tput_mbps) = (s.ncpu, s.memory_gib, s.max_iops, s.max_tput_mbps)
            THEN 'unchanged' ELSE 'updated' END AS action
FROM vm_types v JOIN source s ON v.instance_type = s.instance_type
UNION ALL
SELECT id, instance_type, ncpu, memory_gib, max_iops, max_tput_mbps, 'kept'
FROM vm_types ANTI JOIN source USING (instance_type)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM vm_types) + row_number() OVER (ORDER BY instance_type), *, 'inserted'
FROM source ANTI JOIN vm_types USING (instance_type)
