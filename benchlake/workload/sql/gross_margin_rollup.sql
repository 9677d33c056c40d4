WITH margins AS (
  SELECT (grouping(i_category) + grouping(i_class))::INTEGER AS level, i_category, i_class,
         (coalesce(sum(net_profit), 0) * 100)::DOUBLE / nullif(sum(ext_sales_price) * 100, 0)::DOUBLE AS gross_margin
  FROM channel_sales JOIN item_dim ON item_sk = i_item_sk
  WHERE channel = 'store'
  GROUP BY ROLLUP (i_category, i_class)
  HAVING count(*) > 0),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY level, CASE WHEN level = 0 THEN i_category END ORDER BY gross_margin NULLS LAST)::INTEGER AS rank_in_parent
  FROM margins)
SELECT row_number() OVER (ORDER BY level DESC, CASE WHEN level = 0 THEN i_category END NULLS LAST, rank_in_parent,
                          i_category NULLS LAST, i_class NULLS LAST)::INTEGER AS position, *
FROM ranked
QUALIFY position <= 100
