SELECT *, rank() OVER (PARTITION BY i_category ORDER BY sales_amt DESC)::INTEGER AS rank_in_category
FROM (SELECT (7 - bit_count(grouping(i_class, i_brand, i_item_id, sold_year, sold_month, outlet_sk)))::INTEGER AS depth,
             i_category, i_class, i_brand, i_item_id, sold_year, sold_month, outlet_sk,
             coalesce(sum(quantity * sales_price), 0)::DECIMAL(20, 2) AS sales_amt
      FROM (SELECT *, year(sold_date)::INTEGER AS sold_year, month(sold_date)::INTEGER AS sold_month FROM channel_sales)
        JOIN item_dim ON item_sk = i_item_sk
      WHERE channel = 'store' AND sold_date IS NOT NULL
      GROUP BY i_category, ROLLUP (i_class, i_brand, i_item_id, sold_year, sold_month, outlet_sk))
QUALIFY rank_in_category <= 100
