SELECT channel, returned, count(DISTINCT order_number) AS order_count,
       coalesce(sum(ext_sales_price), 0)::DECIMAL(20, 2) AS sales_amt, coalesce(sum(net_profit), 0)::DECIMAL(20, 2) AS profit
FROM (SELECT *, EXISTS (SELECT 1 FROM channel_returns r WHERE r.channel = s.channel AND r.order_number = s.order_number) AS returned
      FROM channel_sales s
      WHERE channel IN ('catalog', 'web') AND ship_date BETWEEN DATE '2021-10-01' AND DATE '2021-10-01' + 60
        AND EXISTS (SELECT 1 FROM channel_sales o
                    WHERE o.channel = s.channel AND o.order_number = s.order_number AND o.warehouse_sk <> s.warehouse_sk))
GROUP BY ALL
