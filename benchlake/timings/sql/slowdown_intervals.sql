-- uses: query_times
WITH series AS (
  SELECT revision, scale_gb, query_no, count(*) AS n, avg(ln(ms)) AS mean, var_samp(ln(ms)) / count(*) AS error
  FROM query_times
  WHERE ms > 0
  GROUP BY ALL
  HAVING n >= 3),
compared AS (
  SELECT own.revision, scale_gb, query_no, own.n AS sessions, base.n AS baseline_sessions,
         round(own.mean - base.mean, 12) AS shift, own.error + base.error AS both_errors,
         (own.error ** 2 / (own.n - 1) + base.error ** 2 / (base.n - 1)) / both_errors ** 2 AS x,
         if(both_errors > 0,
            sqrt(both_errors) * (1.959964 + x * (2.372271 + x * (2.822499 + x * (2.555850 + x * 1.589534)))), 0) AS margin
  FROM series own JOIN series base USING (scale_gb, query_no)
  WHERE own.revision <> 'mainline' AND base.revision = 'mainline')
SELECT revision, scale_gb, query_no, sessions, baseline_sessions, exp(shift) AS slowdown,
       exp(shift - margin) AS low, exp(shift + margin) AS high,
       CASE WHEN low > 1 THEN 'slower' WHEN high < 1 THEN 'faster' ELSE 'unclear' END AS verdict
FROM compared
