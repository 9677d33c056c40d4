-- uses: logged_timings
WITH times AS (
  SELECT host_name, session_id, revision, scale_gb, query_no, sum(elapsed)::DOUBLE AS ms
  FROM logged_timings
  GROUP BY ALL
  HAVING ms > 0),
compared AS (
  SELECT host_name, ln(ms) - avg(ln(ms)) OVER other_hosts AS excess
  FROM times
  WINDOW other_hosts AS (PARTITION BY revision, scale_gb, query_no ORDER BY host_name
                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP))
SELECT host_name, count(*) AS points, exp(avg(excess)) AS slowdown
FROM compared
WHERE excess IS NOT NULL
GROUP BY ALL
