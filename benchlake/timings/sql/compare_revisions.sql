-- uses: query_times
WITH means AS (
  SELECT revision, scale_gb, query_no, avg(ms) AS ms, sum((elapsed * 1000000)::HUGEINT) AS total, count(*) AS n FROM query_times GROUP BY ALL),
wanted AS (
  SELECT DISTINCT own.revision, scale_gb, other.query_no
  FROM (SELECT DISTINCT revision, scale_gb FROM means) own JOIN means other USING (scale_gb)
  WHERE own.revision <> 'mainline' AND other.revision IN (own.revision, 'mainline'))
SELECT revision, scale_gb, query_no, r.ms AS mean_ms, b.ms AS baseline_ms, r.ms / nullif(b.ms, 0) AS ratio,
       CASE WHEN r.ms IS NULL THEN 'only_baseline' WHEN b.ms IS NULL THEN 'only_revision'
            WHEN 100 * r.total * b.n > 105 * b.total * r.n THEN 'regressed'
            WHEN 100 * r.total * b.n < 95 * b.total * r.n THEN 'improved' ELSE 'same' END AS verdict
FROM wanted
  LEFT JOIN means r USING (revision, scale_gb, query_no)
  LEFT JOIN (SELECT * EXCLUDE (revision) FROM means WHERE revision = 'mainline') b USING (scale_gb, query_no)
