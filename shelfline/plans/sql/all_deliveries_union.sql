-- All divisions' deliveries with the restock code.
SELECT d.division, d.store, d.type, d.date, d.upc, d.code, d.num, d.qty, d.transition_year,
       d.transition_season, c.unique_replen_code
FROM deliveries d LEFT JOIN item_catalog c USING (code)
