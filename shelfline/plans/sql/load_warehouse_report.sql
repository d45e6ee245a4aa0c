-- Warehouse units per known code from the latest report listing it.
SELECT code, on_hand::BIGINT AS on_hand, report_date FROM warehouse_stock
