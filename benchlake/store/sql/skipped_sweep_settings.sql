-- uses: index_result_files
WITH marked AS (
  SELECT *, EXISTS (SELECT 1 FROM index_result_files f WHERE f.plan_id = p.plan_id) AS answered FROM planned_runs p),
tried AS (
  SELECT host_id, answered, COLUMNS('^kernel_(.*)')::VARCHAR AS '\1'
  FROM marked m
  WHERE EXISTS (SELECT 1 FROM marked o WHERE o.sweep_id = m.sweep_id AND o.answered AND o.position > m.position)
     OR answered)
SELECT instance_type, setting, value, count(*) AS attempted, count(*) FILTER (NOT answered) AS skipped,
       skipped / attempted AS skip_rate, count(DISTINCT host_id) FILTER (NOT answered) AS skipping_hosts
FROM (UNPIVOT tried ON COLUMNS(* EXCLUDE (host_id, answered)) INTO NAME setting VALUE value)
  LEFT JOIN bench_hosts USING (host_id)
GROUP BY instance_type, setting, value
