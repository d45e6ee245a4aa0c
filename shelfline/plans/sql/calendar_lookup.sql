-- Vendor and retailer fiscal year and week of every sold day.
SELECT d.day, f.vendor_year::INT AS vendor_year, f.vendor_week::INT AS vendor_week,
       f.retail_year::INT AS retail_year, f.retail_week::INT AS retail_week,
       f.retail_period::INT AS retail_period
FROM (SELECT DISTINCT day FROM scan_feed) d LEFT JOIN fiscal_days f ON f.date = d.day
