-- Rounded sales and units per chain and retail period, plus a total row.
WITH per AS (
    SELECT ds.chain, f.retail_period::INT AS period, round(sum(s.sales), 0)::DECIMAL(18,0) AS sales,
           sum(s.qty)::BIGINT AS units
    FROM sales_fact s JOIN report_ctx c ON c.division = s.division AND s.store_year = c.y
    JOIN fiscal_days f ON f.date = s.date
    JOIN division_settings ds ON ds.division = s.division
    WHERE f.retail_period IS NOT NULL
    GROUP BY ds.chain, f.retail_period
)
SELECT chain, period, sales, units FROM per
UNION ALL
SELECT chain, NULL::INT, sum(sales)::DECIMAL(18,0), sum(units)::BIGINT FROM per GROUP BY chain
