-- Per division: reporting year, week after the lag, and weeks sold.
SELECT y.division, y.y::INT AS y, (w.w - ds.week_lag)::INT AS w, w.n::BIGINT AS n
FROM (SELECT division, max(vendor_year) AS y FROM sales_fact GROUP BY division) y
JOIN (SELECT s.division, arg_max(s.store_week, s.date) AS w, count(DISTINCT s.store_week) AS n
      FROM sales_fact s JOIN (SELECT division, max(vendor_year) AS y FROM sales_fact GROUP BY division) m
        ON m.division = s.division AND s.store_year = m.y
      GROUP BY s.division) w USING (division)
JOIN division_settings ds USING (division)
