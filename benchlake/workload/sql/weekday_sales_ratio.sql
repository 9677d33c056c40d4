WITH weeks AS (
  SELECT sold_date - dayofweek(sold_date)::INTEGER AS week_start,
         [sum(ext_sales_price) FILTER (dayofweek(sold_date) = 0), sum(ext_sales_price) FILTER (dayofweek(sold_date) = 1),
          sum(ext_sales_price) FILTER (dayofweek(sold_date) = 2), sum(ext_sales_price) FILTER (dayofweek(sold_date) = 3),
          sum(ext_sales_price) FILTER (dayofweek(sold_date) = 4), sum(ext_sales_price) FILTER (dayofweek(sold_date) = 5),
          sum(ext_sales_price) FILTER (dayofweek(sold_date) = 6)]::DOUBLE[] AS days
  FROM channel_sales WHERE channel IN ('web', 'catalog') GROUP BY ALL)
SELECT a.week_start, a.days[1] / nullif(b.days[1], 0) AS sun_ratio, a.days[2] / nullif(b.days[2], 0) AS mon_ratio,
       a.days[3] / nullif(b.days[3], 0) AS tue_ratio, a.days[4] / nullif(b.days[4], 0) AS wed_ratio,
       a.days[5] / nullif(b.days[5], 0) AS thu_ratio, a.days[6] / nullif(b.days[6], 0) AS fri_ratio,
       a.days[7] / nullif(b.days[7], 0) AS sat_ratio
FROM weeks a JOIN weeks b ON b.week_start = a.week_start + 371
