SELECT order_number, customer_sk, count(*) AS lines, coalesce(sum(ext_sales_price), 0)::DECIMAL(20, 2) AS sales_amt,
       count(*) OVER (PARTITION BY customer_sk) AS customer_tickets
FROM channel_sales
WHERE channel = 'store' AND customer_sk IS NOT NULL
GROUP BY order_number, customer_sk
HAVING count(*) BETWEEN 15 AND 20
