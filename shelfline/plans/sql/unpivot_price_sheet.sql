-- One approval price per division and code from the wide price sheet.
SELECT substr(name, 7) AS division, split_part(item, ' ', 1) AS code, value::DECIMAL(18,2) AS store_price
FROM (UNPIVOT price_sheet ON COLUMNS('^price_') INTO NAME name VALUE value)
WHERE value IS NOT NULL
