-- uses: document_bins
SELECT vm_id, disk_id, kernel_io_scheduler, jobname, direction, count(DISTINCT id) AS runs, total::BIGINT AS ios,
       min(latency) FILTER (reached * 2 >= total) AS p50_ns, min(latency) FILTER (reached * 100 >= total * 99) AS p99_ns,
       min(latency) FILTER (reached * 1000 >= total * 999) AS p999_ns
FROM (SELECT * EXCLUDE (ios), sum(ios) OVER (merged ORDER BY latency) AS reached, sum(ios) OVER merged AS total
      FROM document_bins JOIN runs USING (id)
      WHERE ios > 0
      WINDOW merged AS (PARTITION BY vm_id, disk_id, kernel_io_scheduler, jobname, direction))
GROUP BY ALL
