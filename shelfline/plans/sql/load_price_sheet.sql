-- Approval prices keyed by division and code.
SELECT division, code, store_price FROM prices
