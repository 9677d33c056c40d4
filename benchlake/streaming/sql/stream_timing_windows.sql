-- uses: logged_timings
SELECT logged_at::DATE AS day, revision, scale_gb, count(*) AS timings, sum(elapsed)::DOUBLE AS total_ms, max(elapsed)::DOUBLE AS max_ms
FROM logged_timings
GROUP BY ALL
