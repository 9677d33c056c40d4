-- uses: document_bins, measured_runs
WITH points AS (
  SELECT id AS run_id, vm_id, disk_id, workload_id, bandwidth, min(latency) AS p99_ns
  FROM (SELECT id, latency, sum(ios) OVER (PARTITION BY id ORDER BY latency) AS reached, sum(ios) OVER (PARTITION BY id) AS total
        FROM document_bins) JOIN measured_runs USING (id)
  WHERE total > 0 AND reached * 100 >= total * 99
  GROUP BY ALL)
SELECT * FROM points p
WHERE NOT EXISTS (SELECT 1 FROM points q
                  WHERE q.vm_id = p.vm_id AND q.disk_id = p.disk_id AND q.workload_id = p.workload_id
                    AND q.bandwidth >= p.bandwidth AND q.p99_ns <= p.p99_ns AND (q.bandwidth > p.bandwidth OR q.p99_ns < p.p99_ns))
