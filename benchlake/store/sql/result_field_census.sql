WITH RECURSIVE nodes AS (
  SELECT id, data ->> '$."tool version"' AS tool_version, NULL::VARCHAR AS path, data::JSON AS value, false AS is_member, true AS entered
  FROM runs WHERE json_type(data) = 'OBJECT'
  UNION ALL
  SELECT n.id, tool_version,
         CASE WHEN json_type(n.value) = 'ARRAY' THEN n.path || '[]' ELSE concat_ws('.', n.path, child.key) END,
         child.value, json_type(n.value) = 'OBJECT', json_type(n.value) = 'ARRAY' OR child.key <> 'bins'
  FROM nodes n, json_each(n.value) child
  WHERE n.entered AND json_type(n.value) IN ('OBJECT', 'ARRAY'))
SELECT tool_version, path,
       CASE coalesce(json_type(value), 'NULL') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
       count(*) AS occurrences, count(DISTINCT id) AS documents
FROM nodes
WHERE is_member
GROUP BY ALL
