-- Tries every split and measures its squared error.
-- uses: query_times
WITH series AS (
  SELECT revision, scale_gb, query_no, count(*) AS sessions,
         list(ms ORDER BY started_at, session_id) AS times, list(session_id ORDER BY started_at, session_id) AS ids,
         list(elapsed ORDER BY started_at, session_id) AS exact_times
  FROM query_times GROUP BY ALL),
splits AS (
  SELECT *, list_avg(times[:k]) AS before_ms, list_avg(times[k + 1:]) AS after_ms,
         list_sum(exact_times[:k]) * (sessions - k) AS a, list_sum(exact_times[k + 1:]) * k AS b,
         k * list_var_pop(times[:k]) + (sessions - k) * list_var_pop(times[k + 1:]) AS error
  FROM (SELECT *, unnest(range(3, sessions - 2)) AS k FROM series)
  QUALIFY row_number() OVER (PARTITION BY revision, scale_gb, query_no ORDER BY round(error, 7), k) = 1)
SELECT revision, scale_gb, query_no, sessions, ids[k + 1] AS first_session_after, before_ms, after_ms
FROM splits
WHERE 5 * greatest(a, b) > 6 * least(a, b)
