-- All divisions' sales facts with the restock code.
SELECT s.division, s.store, s.date, s.upc11, s.store_year, s.store_week, s.vendor_year, s.vendor_week,
       s.code, s.sales, s.qty, s.transition_year, s.transition_season, c.unique_replen_code
FROM sales_fact s LEFT JOIN item_catalog c USING (code)
