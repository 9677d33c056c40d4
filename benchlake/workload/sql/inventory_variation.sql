WITH swings AS (
  SELECT warehouse_sk, item_sk, date_trunc('month', inv_date)::DATE AS month, avg(quantity_on_hand) AS mean_qty,
         stddev_samp(quantity_on_hand) / mean_qty AS variation
  FROM inventory
  GROUP BY warehouse_sk, item_sk, month
  HAVING mean_qty > 0 AND variation > 1 + 1e-13)
SELECT a.*, b.mean_qty AS next_mean_qty, b.variation AS next_variation
FROM swings a JOIN swings b ON a.warehouse_sk = b.warehouse_sk AND a.item_sk = b.item_sk AND b.month = a.month + INTERVAL 1 MONTH
