-- Stores of each division ranked by unrounded sales of the reporting year.
WITH y AS (SELECT division, max(vendor_year) AS y FROM sales_fact GROUP BY division),
per AS (
    SELECT s.division, s.store, sum(s.sales) AS total
    FROM sales_fact s JOIN y ON y.division = s.division AND s.vendor_year = y.y
    GROUP BY s.division, s.store
)
SELECT division, store,
       row_number() OVER (PARTITION BY division ORDER BY total DESC NULLS FIRST, store)::INT AS rank,
       round(total, 0)::DECIMAL(18,0) AS sales
FROM per
