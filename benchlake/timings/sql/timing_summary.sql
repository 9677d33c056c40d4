-- uses: query_times
SELECT revision, scale_gb, query_no, count(*) AS sessions, min(ms) AS min_ms, avg(ms) AS mean_ms, median(ms) AS median_ms, max(ms) AS max_ms
FROM query_times
GROUP BY ALL
