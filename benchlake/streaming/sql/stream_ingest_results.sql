-- uses: ingest_results
SELECT landed_at::DATE AS landed_day, coalesce(reason, 'accepted') AS outcome, count(*) AS results
FROM ingest_results JOIN landed_results USING (landing_id)
GROUP BY ALL
