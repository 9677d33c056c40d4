WITH strongest AS (
  SELECT r_name, n_name, sum(l_extendedprice) AS revenue
  FROM lineitem JOIN supplier ON l_suppkey = s_suppkey JOIN nation ON s_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
  WHERE NOT isnan(l_extendedprice)
  GROUP BY r_name, n_name
  QUALIFY rank() OVER (ORDER BY sum(l_extendedprice) DESC) <= 5)
SELECT *, rank() OVER (PARTITION BY level, CASE WHEN level = 0 THEN r_name END ORDER BY revenue DESC)::INTEGER AS rank_in_parent
FROM (SELECT (grouping(r_name) + grouping(n_name))::INTEGER AS level, r_name, n_name, sum(revenue) AS revenue
      FROM strongest GROUP BY ROLLUP (r_name, n_name) HAVING count(*) > 0)
