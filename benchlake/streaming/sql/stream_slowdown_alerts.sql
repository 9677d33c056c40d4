-- uses: logged_timings
SELECT session_id, file_name, line_no, revision, scale_gb, query_no, elapsed::DOUBLE AS elapsed_ms,
       baseline::DOUBLE AS baseline_ms, elapsed_ms / baseline_ms AS factor
FROM logged_timings
  JOIN (SELECT scale_gb, query_no, median(elapsed) AS baseline FROM logged_timings WHERE revision = 'mainline' GROUP BY ALL)
  USING (scale_gb, query_no)
WHERE revision <> 'mainline' AND baseline > 0 AND elapsed * 2 > baseline * 3
