SELECT upper(p_name[:3]) AS name_start, p_brand || '/' || p_type AS label, count(*) AS lines,
       coalesce(sum(l_extendedprice) FILTER (NOT isnan(l_extendedprice)), 0) AS revenue
FROM lineitem JOIN part ON l_partkey = p_partkey
WHERE p_type = 'PROMO' AND p_size BETWEEN 1 AND 10 AND l_quantity > 30 AND NOT isnan(l_quantity)
   OR p_type = 'SMALL' AND p_size > 40 AND l_discount > 0.05 AND NOT isnan(l_discount)
   OR p_type IN ('ECONOMY', 'LARGE') AND p_retailprice BETWEEN 900 AND 930 AND NOT isnan(p_retailprice)
GROUP BY ALL
