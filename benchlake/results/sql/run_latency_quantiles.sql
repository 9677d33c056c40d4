-- uses: document_bins
SELECT id AS run_id, job_no::INTEGER AS job_no, direction, jobname, total::BIGINT AS ios,
       min(latency) FILTER (reached * 2 >= total) AS p50_ns, min(latency) FILTER (reached * 100 >= total * 95) AS p95_ns,
       min(latency) FILTER (reached * 100 >= total * 99) AS p99_ns, min(latency) FILTER (reached * 1000 >= total * 999) AS p999_ns,
       max(latency) FILTER (n > 0) AS max_ns
FROM (SELECT * RENAME (ios AS n), sum(ios) OVER (PARTITION BY id, job_no, direction ORDER BY latency) AS reached,
             sum(ios) OVER (PARTITION BY id, job_no, direction) AS total
      FROM document_bins)
WHERE total > 0
GROUP BY ALL
