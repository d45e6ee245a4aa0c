-- Scan lines whose trimmed UPC is missing or not 11 characters long.
SELECT division, 'upc_length' AS "check", source_file || ':' || line_no AS key, upc AS detail
FROM scan_norm WHERE upc11 IS NULL OR length(upc11) <> 11
