-- 2024 sales per division of stores outside 400-499.
SELECT division, sum(sales)::DECIMAL(18,2) AS sales FROM sales_fact
WHERE store_year = 2024 AND store NOT BETWEEN 400 AND 499 GROUP BY division
