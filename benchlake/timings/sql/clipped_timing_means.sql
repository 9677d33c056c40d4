-- uses: query_times
WITH RECURSIVE passes AS (
  SELECT revision, scale_gb, query_no, 0 AS rounds, count(*) AS sessions, list(ms) AS times FROM query_times GROUP BY ALL
  UNION ALL
  SELECT revision, scale_gb, query_no, rounds + 1, sessions, remaining
  FROM (SELECT *, [ms FOR ms IN times IF NOT abs(ms - mean) > 3 * deviation + 1e-9] AS remaining
        FROM (SELECT *, list_avg(times) AS mean, list_stddev_samp(times) AS deviation FROM passes WHERE len(times) > 1))
  WHERE len(remaining) < len(times))
SELECT revision, scale_gb, query_no, rounds, sessions - len(times) AS removed, len(times) AS kept, list_avg(times) AS mean_ms
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY revision, scale_gb, query_no)
