SELECT DISTINCT item_sk, sold_date,
       (sum(coalesce(sales_price, 0)) FILTER (channel = 'web') OVER so_far)::DECIMAL(20, 2) AS web_total,
       (sum(coalesce(sales_price, 0)) FILTER (channel = 'store') OVER so_far)::DECIMAL(20, 2) AS store_total
FROM channel_sales
WHERE channel IN ('web', 'store') AND sold_date IS NOT NULL
WINDOW so_far AS (PARTITION BY item_sk ORDER BY sold_date)
QUALIFY web_total > store_total
