-- uses: query_times
SELECT revision, query_no, count(*) AS points, regr_slope(ln(ms), ln(scale_gb)) AS exponent,
       exp(regr_intercept(ln(ms), ln(scale_gb))) AS base_ms, base_ms * pow(1000, exponent) AS projected_ms
FROM query_times
WHERE ms > 0 AND scale_gb > 0
GROUP BY revision, query_no
HAVING count(DISTINCT scale_gb) >= 2
