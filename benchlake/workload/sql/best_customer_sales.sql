WITH lines AS (SELECT *, coalesce(quantity * sales_price, 0) AS value, date_trunc('month', sold_date)::DATE AS month FROM channel_sales),
in_store AS (SELECT * FROM lines WHERE channel = 'store' AND year(sold_date) BETWEEN 2019 AND 2022),
spends AS (SELECT customer_sk, sum(value) AS spend FROM in_store WHERE customer_sk IS NOT NULL GROUP BY ALL)
SELECT customer_sk, month, count(*) AS lines, sum(value)::DECIMAL(20, 2) AS sales_amt
FROM lines
WHERE channel IN ('catalog', 'web') AND sold_date IS NOT NULL
  AND item_sk IN (SELECT item_sk FROM in_store GROUP BY item_sk, month HAVING count(*) > 4)
  AND customer_sk IN (SELECT customer_sk FROM spends WHERE spend * (SELECT count(*) FROM spends) > 2 * (SELECT sum(spend) FROM spends))
GROUP BY ALL
