SELECT channel, year(sold_date)::INTEGER AS sold_year, count(*) AS lines, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(net_profit), 0)::DECIMAL(20, 2) AS net_profit
FROM channel_sales
WHERE sales_price BETWEEN 50 AND 100
GROUP BY ALL
