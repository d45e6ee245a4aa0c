-- Ledger export lines as delivery and credit rows.
SELECT source_file, line_no, division, store, type, date, upc, code, num, qty
FROM ledger_parsed
