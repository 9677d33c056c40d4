SELECT *, rank() OVER (PARTITION BY channel ORDER BY return_ratio DESC)::INTEGER AS return_rank,
       rank() OVER (PARTITION BY channel ORDER BY currency_ratio DESC)::INTEGER AS currency_rank
FROM (SELECT channel, item_sk, coalesce(sum(return_quantity), 0) / sum(quantity) AS return_ratio,
             (coalesce(sum(return_amt), 0) * 100)::BIGINT / (sum(ext_sales_price) * 100)::BIGINT AS currency_ratio
      FROM channel_sales LEFT JOIN channel_returns USING (channel, order_number, item_sk)
      WHERE quantity > 0 AND ext_sales_price > 0
      GROUP BY channel, item_sk
      HAVING count(*) >= 5)
QUALIFY return_rank <= 10 OR currency_rank <= 10
