SELECT *, 100 * revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY channel, i_class), 0) AS share_pct
FROM (SELECT channel, i_item_id, i_item_desc, i_category, i_class, i_current_price,
             coalesce(sum(ext_sales_price), 0)::DECIMAL(20, 2) AS revenue
      FROM channel_sales JOIN item_dim ON item_sk = i_item_sk
      WHERE sold_date BETWEEN DATE '2021-11-15' AND DATE '2021-11-15' + 30 AND i_category IN ('Garden', 'Kitchen', 'Audio')
      GROUP BY ALL)
