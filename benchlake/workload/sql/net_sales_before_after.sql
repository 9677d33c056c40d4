SELECT warehouse_sk, i_item_id,
       coalesce(sum(net) FILTER (sold_date < DATE '2021-11-15'), 0)::DECIMAL(20, 2) AS net_before,
       coalesce(sum(net) FILTER (sold_date >= DATE '2021-11-15'), 0)::DECIMAL(20, 2) AS net_after
FROM (SELECT s.*, coalesce(ext_sales_price, 0) - coalesce(refunded_cash, 0) AS net
      FROM channel_sales s LEFT JOIN channel_returns USING (channel, order_number, item_sk))
  JOIN item_dim ON item_sk = i_item_sk
WHERE channel = 'catalog' AND warehouse_sk IS NOT NULL AND sold_date BETWEEN DATE '2021-11-15' - 30 AND DATE '2021-11-15' + 30
GROUP BY ALL
