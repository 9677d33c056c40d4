SELECT channel, i_manufact_id, count(*) AS lines, sum(ext_discount_amt)::DECIMAL(20, 2) AS excess_amt
FROM (SELECT * FROM channel_sales
      WHERE channel IN ('catalog', 'web') AND sold_date BETWEEN DATE '2021-10-01' AND DATE '2021-10-01' + 90
      WINDOW same_item AS (PARTITION BY channel, item_sk)
      QUALIFY 10 * ext_discount_amt * count(ext_discount_amt) OVER same_item > 13 * sum(ext_discount_amt) OVER same_item)
  JOIN item_dim ON item_sk = i_item_sk
GROUP BY ALL
