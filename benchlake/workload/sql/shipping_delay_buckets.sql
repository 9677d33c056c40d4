SELECT channel, warehouse_sk, outlet_sk, count(*) FILTER (delay <= 30) AS days_30, count(*) FILTER (delay BETWEEN 31 AND 60) AS days_60,
       count(*) FILTER (delay BETWEEN 61 AND 90) AS days_90, count(*) FILTER (delay BETWEEN 91 AND 120) AS days_120,
       count(*) FILTER (delay > 120) AS days_over
FROM (SELECT *, ship_date - sold_date AS delay FROM channel_sales)
WHERE channel IN ('catalog', 'web') AND delay IS NOT NULL
GROUP BY ALL
