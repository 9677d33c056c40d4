SELECT s.item_sk, i.warehouse_sk, date_trunc('week', inv_date)::DATE AS week_start,
       count(promo_sk) AS promo, count(*) - count(promo_sk) AS no_promo
FROM channel_sales s
  JOIN inventory i ON i.item_sk = s.item_sk AND yearweek(inv_date) = yearweek(sold_date) AND quantity_on_hand < quantity
WHERE channel = 'catalog' AND ship_date > sold_date + 5
GROUP BY ALL
