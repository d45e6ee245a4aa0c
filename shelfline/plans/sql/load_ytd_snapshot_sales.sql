-- Weekly sales rows from differences of cumulative snapshots.
SELECT division, store, date, upc11, store_year, store_week, vendor_year, vendor_week, code,
       sales, qty, transition_year, transition_season
FROM snapshot_sales
