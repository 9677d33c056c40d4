WITH lines AS (
  SELECT channel, outlet_sk, ext_sales_price AS sold, 0 AS returned, net_profit AS gained
  FROM channel_sales WHERE sold_date BETWEEN DATE '2021-11-15' AND DATE '2021-11-15' + 14
  UNION ALL
  SELECT channel, CASE WHEN channel = 'web' THEN s.outlet_sk ELSE r.outlet_sk END, 0, return_amt, -net_loss
  FROM channel_returns r LEFT JOIN channel_sales s USING (channel, order_number, item_sk)
  WHERE returned_date BETWEEN DATE '2021-11-15' AND DATE '2021-11-15' + 14)
SELECT (grouping(channel) + grouping(outlet_sk))::INTEGER AS level, channel, outlet_sk,
       coalesce(sum(sold), 0)::DECIMAL(20, 2) AS sales_amt, coalesce(sum(returned), 0)::DECIMAL(20, 2) AS returns_amt,
       coalesce(sum(gained), 0)::DECIMAL(20, 2) AS profit
FROM lines
WHERE outlet_sk IS NOT NULL
GROUP BY ROLLUP (channel, outlet_sk)
HAVING count(*) > 0
