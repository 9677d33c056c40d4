SELECT *, avg(total_return) OVER (PARTITION BY c_nationkey) AS nation_mean
FROM (SELECT c_custkey, c_name, c_nationkey, sum(l_extendedprice) AS total_return
      FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
      WHERE l_returnflag = 'R' AND NOT isnan(l_extendedprice) AND c_nationkey IS NOT NULL
      GROUP BY ALL)
QUALIFY total_return > 1.2 * nation_mean
