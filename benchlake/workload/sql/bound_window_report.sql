SELECT start_date::DATE AS start_date, days, p.channel, count(item_sk) AS lines,
       coalesce(sum(ext_sales_price), 0)::DECIMAL(20, 2) AS revenue, coalesce(sum(net_profit), 0)::DECIMAL(20, 2) AS profit
FROM (SELECT * FROM generate_series(DATE '2019-01-01', DATE '2022-12-01', INTERVAL 1 MONTH) a(start_date),
                    unnest([14, 30, 60, 90]) b(days), unnest(['store', 'catalog', 'web']) c(channel)) p
  LEFT JOIN channel_sales s ON s.channel = p.channel AND sold_date BETWEEN start_date::DATE AND start_date::DATE + days
GROUP BY ALL
