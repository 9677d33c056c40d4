WITH lines AS (
  SELECT *, quantity * list_price AS value
  FROM channel_sales LEFT JOIN item_dim ON item_sk = i_item_sk WHERE year(sold_date) BETWEEN 2020 AND 2022),
everywhere AS (
  SELECT i_brand, i_class, i_category FROM lines WHERE channel = 'store'
  INTERSECT SELECT i_brand, i_class, i_category FROM lines WHERE channel = 'catalog'
  INTERSECT SELECT i_brand, i_class, i_category FROM lines WHERE channel = 'web')
SELECT channel, i_brand, i_class, i_category, sum(value)::DECIMAL(20, 2) AS sales_amt, count(*) AS lines
FROM lines JOIN everywhere USING (i_brand, i_class, i_category)
WHERE year(sold_date) = 2022 AND month(sold_date) = 11
GROUP BY channel, i_brand, i_class, i_category
HAVING sum(value) * (SELECT count(value) FROM lines) > (SELECT sum(value) FROM lines)
