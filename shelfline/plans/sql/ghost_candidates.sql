-- Stock long unsold and long undelivered, as of 2024-12-29.
SELECT a.division, a.store, a.item_group, a.display_size, a.season, a.case_size, a.deliveries, a.credit,
       a.total_sales, a.adjustment, a.on_hand, a.case_qty, a.last_sale, a.last_delivery
FROM inventory_age a JOIN division_settings ds USING (division)
WHERE a.last_sale IS NOT NULL AND a.case_qty <> 0 AND a.on_hand >= 0
  AND a.last_sale <= DATE '2024-12-29' - to_months(ds.ghost_sales_month)
  AND a.last_delivery <= DATE '2024-12-29' - to_months(ds.ghost_deliv_month)
