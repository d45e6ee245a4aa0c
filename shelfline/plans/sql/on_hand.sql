-- Stock on hand per (division, store, item_group) in units and cases.
SELECT division, store, item_group, display_size, season, case_size, deliveries, credit,
       total_sales, adjustment, on_hand, case_qty
FROM on_hand
