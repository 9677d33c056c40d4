-- uses: collect_query_timings
WITH sums AS (
  SELECT revision, scale_gb, query_no, count(*) AS timings, count(DISTINCT session_id) AS sessions,
         sum((elapsed_ms::DECIMAL(28, 9) * 1000000000)::HUGEINT) AS spent
  FROM collect_query_timings WHERE elapsed_ms IS NOT NULL GROUP BY ALL),
paired AS (
  SELECT own.*, own.spent * base.sessions AS time, base.spent * own.sessions AS base_time, time / base_time AS ratio
  FROM sums own LEFT JOIN (SELECT * FROM sums WHERE revision = 'mainline' AND spent > 0) base
    ON base.scale_gb = own.scale_gb AND base.query_no = own.query_no AND own.spent > 0
  WHERE own.revision <> 'mainline')
SELECT revision, scale_gb, sum(timings)::BIGINT AS timings, count(ratio)::INTEGER AS compared,
       (count(*) FILTER (100 * time > 105 * base_time))::INTEGER AS regressed,
       (count(*) FILTER (100 * time < 95 * base_time))::INTEGER AS improved, geomean(ratio) AS geomean_ratio,
       first(query_no ORDER BY ratio DESC, query_no) FILTER (ratio IS NOT NULL) AS worst_query
FROM paired
GROUP BY revision, scale_gb
