SELECT row_number() OVER (ORDER BY net DESC, customer_sk)::INTEGER AS position, *
FROM (SELECT customer_sk, coalesce(bought, 0)::DECIMAL(20, 2) AS spent, coalesce(returned, 0)::DECIMAL(20, 2) AS returned_amt,
             (spent - returned_amt)::DECIMAL(20, 2) AS net
      FROM (SELECT customer_sk, sum(ext_sales_price) AS bought FROM channel_sales GROUP BY ALL)
        FULL JOIN (SELECT customer_sk, sum(return_amt) AS returned FROM channel_returns GROUP BY ALL) USING (customer_sk)
      WHERE customer_sk IS NOT NULL)
QUALIFY position <= 100
