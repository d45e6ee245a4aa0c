-- One write-off of the whole stock per ghost candidate, as of 2024-12-29.
SELECT a.division, a.store, a.item_group, 'ghost' AS kind, (-a.on_hand)::BIGINT AS qty,
       a.last_sale AS effective_date, DATE '2024-12-29' AS date_created
FROM inventory_age a JOIN division_settings ds USING (division)
WHERE a.last_sale IS NOT NULL AND a.case_qty <> 0 AND a.on_hand >= 0
  AND a.last_sale <= DATE '2024-12-29' - to_months(ds.ghost_sales_month)
  AND a.last_delivery <= DATE '2024-12-29' - to_months(ds.ghost_deliv_month)
