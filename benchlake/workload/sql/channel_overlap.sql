WITH pairs AS (
  SELECT DISTINCT channel, year(sold_date)::INTEGER AS sold_year, customer_sk, item_sk
  FROM channel_sales WHERE customer_sk IS NOT NULL AND sold_date IS NOT NULL)
SELECT sold_year, count(*) FILTER (c.channel IS NULL) AS store_only, count(*) FILTER (s.channel IS NULL) AS catalog_only,
       count(s.channel || c.channel) AS in_both
FROM (SELECT * FROM pairs WHERE channel = 'store') s
  FULL JOIN (SELECT * FROM pairs WHERE channel = 'catalog') c USING (sold_year, customer_sk, item_sk)
GROUP BY ALL
