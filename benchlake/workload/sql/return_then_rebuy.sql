SELECT i_item_id, count(*) AS lines, coalesce(sum(quantity), 0)::BIGINT AS sold_qty,
       coalesce(sum(return_quantity), 0)::BIGINT AS returned_qty, stddev_samp(quantity) AS stddev_qty
FROM channel_sales s JOIN channel_returns r USING (channel, order_number, item_sk, customer_sk) JOIN item_dim ON s.item_sk = i_item_sk
WHERE s.channel = 'store'
  AND EXISTS (SELECT 1 FROM channel_sales c
              WHERE c.channel = 'catalog' AND c.customer_sk = s.customer_sk AND c.item_sk = s.item_sk
                AND c.sold_date BETWEEN returned_date AND returned_date + 180)
GROUP BY ALL
