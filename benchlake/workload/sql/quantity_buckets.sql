SELECT bucket::INTEGER AS bucket, count(item_sk) AS lines, count(list_price) AS priced, count(DISTINCT list_price) AS distinct_prices,
       avg(list_price) AS mean_list_price,
       CASE WHEN 5 * count(item_sk) > sum(count(item_sk)) OVER () THEN 'discount' ELSE 'profit' END AS measure,
       CASE WHEN measure = 'discount' THEN avg(ext_discount_amt) ELSE avg(net_profit) END AS measure_mean
FROM range(1, 6) t(bucket) LEFT JOIN channel_sales ON channel = 'store' AND quantity BETWEEN 20 * bucket - 19 AND 20 * bucket
GROUP BY bucket
