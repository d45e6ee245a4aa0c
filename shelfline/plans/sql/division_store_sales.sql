-- Per store in the reporting year: sales, units, and sales of the last two weeks.
WITH ctx AS (
    SELECT y.division, y.y, w.w - ds.week_lag AS w
    FROM (SELECT division, max(vendor_year) AS y FROM sales_fact GROUP BY division) y
    JOIN (SELECT s.division, arg_max(s.store_week, s.date) AS w
          FROM sales_fact s JOIN (SELECT division, max(vendor_year) AS y FROM sales_fact GROUP BY division) m
            ON m.division = s.division AND s.store_year = m.y GROUP BY s.division) w USING (division)
    JOIN division_settings ds USING (division)
)
SELECT s.division, s.store,
       round(coalesce(sum(s.sales), 0), 0)::DECIMAL(18,0) AS sales,
       coalesce(sum(s.qty), 0)::BIGINT AS units,
       round(coalesce(sum(s.sales) FILTER (WHERE s.store_week = c.w), 0), 0)::DECIMAL(18,0) AS wk,
       round(coalesce(sum(s.sales) FILTER (WHERE s.store_week = c.w - 1), 0), 0)::DECIMAL(18,0) AS prev_wk
FROM sales_fact s JOIN ctx c ON c.division = s.division AND s.store_year = c.y
GROUP BY s.division, s.store
