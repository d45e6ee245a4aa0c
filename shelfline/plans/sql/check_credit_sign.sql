-- Credit memo lines with a positive quantity.
SELECT division, 'credit_sign' AS "check", source_file || ':' || line_no AS key, qty::VARCHAR AS detail
FROM ledger_parsed WHERE type = 'Credit Memo' AND qty > 0
