SELECT *, avg(sales_amt) OVER in_year AS year_mean, lag(sales_amt) OVER in_order AS previous_amt, lead(sales_amt) OVER in_order AS next_amt
FROM (SELECT channel, i_category, i_brand, date_trunc('month', sold_date)::DATE AS month,
             coalesce(sum(ext_sales_price), 0)::DECIMAL(20, 2) AS sales_amt
      FROM channel_sales JOIN item_dim ON item_sk = i_item_sk WHERE sold_date IS NOT NULL GROUP BY ALL)
WINDOW in_year AS (PARTITION BY channel, i_category, i_brand, year(month)),
       in_order AS (PARTITION BY channel, i_category, i_brand ORDER BY month)
QUALIFY year_mean > 0 AND 10 * abs(sales_amt * count(*) OVER in_year - sum(sales_amt) OVER in_year) > sum(sales_amt) OVER in_year
