-- Delivery keys printed on two or more lines of one ledger file.
SELECT source_file, division, store, type, date, upc, code, num, count(*)::BIGINT AS lines,
       sum(qty)::BIGINT AS qty
FROM ledger_parsed GROUP BY ALL HAVING count(*) >= 2
