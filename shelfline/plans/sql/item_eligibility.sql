-- Per division and item group: approved, warehouse cases and in-stock flag.
WITH rows AS (
    SELECT p.division, c.item_group, p.store_price < 999 AS ok, w.on_hand, c.case_size
    FROM prices p JOIN item_catalog c USING (code) LEFT JOIN warehouse_stock w USING (code)
), g AS (
    SELECT division, item_group, bool_or(ok) AS approved,
           sum(coalesce(on_hand, 0)) FILTER (WHERE ok) AS units, max(case_size) FILTER (WHERE ok) AS cs
    FROM rows GROUP BY ALL
)
SELECT g.division, g.item_group, g.approved,
       CASE WHEN g.approved THEN (g.units::DECIMAL(38,10) / g.cs)::DECIMAL(18,6) END AS cases,
       CASE WHEN g.approved THEN g.units::DECIMAL(38,10) / g.cs >= ds.cases_on_hand END AS in_stock
FROM g LEFT JOIN division_settings ds USING (division)
