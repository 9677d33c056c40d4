-- uses: listed_machines, listed_disks, listed_defaults
WITH stored AS (
  SELECT 'vm' AS kind, instance_type AS name, id, field, number::DOUBLE AS number
  FROM vm_types UNPIVOT (number FOR field IN (COLUMNS(* EXCLUDE (id, instance_type, default_scheduler))))
  UNION ALL
  SELECT 'disk', size_gb::VARCHAR, id, field, number
  FROM disk_types UNPIVOT (number FOR field IN (COLUMNS(* EXCLUDE (id, size_gb))))),
listed AS (
  SELECT 'vm' AS kind, instance_type AS name, field, number
  FROM (SELECT * EXCLUDE (entry) FROM listed_machines) UNPIVOT INCLUDE NULLS (number FOR field IN (COLUMNS(* EXCLUDE (instance_type))))
  UNION ALL
  SELECT 'vm', instance_type, field, try_cast(regexp_extract(written, '^[-+0-9.eE]+$') AS DOUBLE)
  FROM listed_defaults UNPIVOT (written FOR field IN (COLUMNS('^default_')))
  WHERE instance_type IN (SELECT instance_type FROM listed_machines)
  UNION ALL
  SELECT 'disk', size_key, field, number
  FROM (SELECT * EXCLUDE (entry) FROM listed_disks) UNPIVOT INCLUDE NULLS (number FOR field IN (COLUMNS(* EXCLUDE (size_key)))))
SELECT kind, name, id, field, 'differs' AS issue, s.number AS table_value, l.number AS file_value
FROM (SELECT * FROM stored SEMI JOIN listed USING (kind, name)) s LEFT JOIN listed l USING (kind, name, field)
WHERE s.number IS DISTINCT FROM l.number
UNION
SELECT kind, name, id, NULL, 'only_table', NULL, NULL FROM stored ANTI JOIN listed USING (kind, name)
UNION
SELECT kind, name, NULL, NULL, 'only_file', NULL, NULL FROM listed ANTI JOIN stored USING (kind, name)
