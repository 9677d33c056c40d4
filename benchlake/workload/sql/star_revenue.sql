SELECT r_name, c_mktsegment, year(o_orderdate)::INTEGER AS order_year, count(*) AS lines, count(DISTINCT o_orderkey) AS order_count,
       coalesce(sum(l_extendedprice * (1 - l_discount)) FILTER (NOT isnan(l_extendedprice) AND NOT isnan(l_discount)), 0) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
  JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
GROUP BY ALL
