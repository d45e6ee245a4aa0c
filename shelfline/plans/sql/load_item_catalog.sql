-- The item catalog, one row per code.
SELECT code, season, category, type, style, additional, display_size, pog_type, upc, upc11, code_qb,
       unique_replen_code, case_size, item_group, item_desc, packing, size
FROM item_catalog
