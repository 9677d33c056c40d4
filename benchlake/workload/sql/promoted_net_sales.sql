SELECT (grouping(channel) + grouping(s.outlet_sk))::INTEGER AS level, channel, s.outlet_sk,
       coalesce(sum(ext_sales_price), 0)::DECIMAL(20, 2) AS sales_amt, coalesce(sum(return_amt), 0)::DECIMAL(20, 2) AS returns_amt,
       sum(coalesce(net_profit, 0) - coalesce(net_loss, 0))::DECIMAL(20, 2) AS profit
FROM channel_sales s LEFT JOIN channel_returns USING (channel, order_number, item_sk) JOIN item_dim ON item_sk = i_item_sk
WHERE sold_date BETWEEN DATE '2021-11-15' AND DATE '2021-11-15' + 30
  AND promo_sk IS NOT NULL AND s.outlet_sk IS NOT NULL AND i_current_price > 50
GROUP BY ROLLUP (channel, s.outlet_sk)
HAVING count(*) > 0
