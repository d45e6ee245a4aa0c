-- Sales fact rows built from the daily and weekly scan feeds.
SELECT division, store, date, upc11, store_year, store_week, vendor_year, vendor_week, code,
       sales, qty, transition_year, transition_season
FROM scan_sales
