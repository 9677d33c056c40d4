WITH buyers AS (
  SELECT channel, year(sold_date)::INTEGER AS sold_year, customer_sk FROM channel_sales WHERE customer_sk IS NOT NULL AND sold_date IS NOT NULL)
SELECT *, 'all_channels' AS segment
FROM (SELECT sold_year, customer_sk FROM buyers WHERE channel = 'store'
      INTERSECT SELECT sold_year, customer_sk FROM buyers WHERE channel = 'catalog'
      INTERSECT SELECT sold_year, customer_sk FROM buyers WHERE channel = 'web')
UNION ALL
SELECT *, 'store_only'
FROM (SELECT sold_year, customer_sk FROM buyers WHERE channel = 'store'
      EXCEPT SELECT sold_year, customer_sk FROM buyers WHERE channel IN ('catalog', 'web'))
