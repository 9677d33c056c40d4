-- The time of each query in each session.
-- uses: logged_timings
SELECT session_id, revision, scale_gb, query_no, sum(elapsed) AS elapsed, sum(elapsed)::DOUBLE AS ms,
       min(logged_at) AS started_at
FROM logged_timings
GROUP BY ALL
