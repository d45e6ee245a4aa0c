-- Sales and delivery facts with catalog attributes.
SELECT kind, division, store, date, code, qty, item_group, season, category, display_size,
       case_size::INT AS case_size
FROM enriched
