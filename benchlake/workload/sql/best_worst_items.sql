WITH ranked AS (
  SELECT *, row_number() OVER (ORDER BY profit DESC, item_sk) AS from_top, row_number() OVER (ORDER BY profit, item_sk) AS from_bottom
  FROM (SELECT item_sk, i_item_id, (sum(net_profit) * 100)::BIGINT / (count(*) * 100) AS profit
        FROM channel_sales JOIN item_dim ON item_sk = i_item_sk WHERE channel = 'store' AND net_profit IS NOT NULL GROUP BY ALL))
SELECT b.from_top::INTEGER AS position, b.item_sk AS best_item_sk, b.i_item_id AS best_item_id, b.profit AS best_profit,
       w.item_sk AS worst_item_sk, w.i_item_id AS worst_item_id, w.profit AS worst_profit
FROM ranked b JOIN ranked w ON w.from_bottom = b.from_top
WHERE b.from_top <= 10
