-- Unknown codes, stores and programs, and item groups with mixed attributes.
SELECT DISTINCT division, "check", key, NULL::VARCHAR AS detail FROM (
    SELECT division, 'unknown_code' AS "check", code AS key FROM ledger_parsed
    WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM item_catalog)
    UNION ALL
    SELECT division, 'unknown_store', store::VARCHAR FROM (
        SELECT division, store FROM ledger_parsed UNION ALL SELECT division, store FROM scan_ok) x
    WHERE store IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM store_roster r WHERE r.division = x.division AND r.store = x.store)
    UNION ALL
    SELECT NULL, 'unknown_program', program_id FROM program_sheet
    WHERE program_id NOT IN (SELECT program_id FROM rack_layouts)
    UNION ALL
    SELECT NULL, 'mixed_group', item_group FROM mixed
)
