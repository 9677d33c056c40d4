-- uses: query_times
SELECT session_id, revision, scale_gb, min(started_at) AS started_at, count(*)::INTEGER AS queries,
       (SELECT count(DISTINCT query_no) FROM query_times other
        WHERE query_no NOT IN (SELECT query_no FROM query_times own WHERE own.session_id = t.session_id))::INTEGER AS missing,
       sum(ms) AS total_ms, exp(avg(ln(nullif(ms, 0)))) AS geomean_ms, first(query_no ORDER BY elapsed DESC, query_no) AS slowest_query
FROM query_times t
GROUP BY session_id, revision, scale_gb
