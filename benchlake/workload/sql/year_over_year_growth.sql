WITH totals AS (
  SELECT customer_sk, channel, year(sold_date)::INTEGER AS sold_year, (coalesce(sum(ext_sales_price), 0) * 100)::HUGEINT AS cents
  FROM channel_sales GROUP BY ALL),
growth AS (
  SELECT customer_sk, channel, later.sold_year, later.cents AS now, earlier.cents AS before
  FROM totals later JOIN totals earlier USING (customer_sk, channel)
  WHERE earlier.sold_year = later.sold_year - 1 AND earlier.cents > 0)
SELECT customer_sk, sold_year, web.now / web.before AS web_growth, store.now / store.before AS store_growth
FROM growth web JOIN growth store USING (customer_sk, sold_year)
WHERE web.channel = 'web' AND store.channel = 'store' AND web.now * store.before > store.now * web.before
