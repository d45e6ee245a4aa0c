-- Sent UPCs of lines refused for their UPC alone, with the one catalog UPC that fits.
WITH sent AS (
    SELECT division, upc11 AS sent_upc, count(*) AS lines, sum(units) AS units, sum(net_amount) AS sales
    FROM scan_norm
    WHERE division IN (SELECT division FROM division_settings) AND upc IS NOT NULL AND NOT regexp_full_match(upc11, '[0-9]{11}')
    GROUP BY ALL
),
fitting AS (
    SELECT DISTINCT s.sent_upc, c.upc11 FROM (SELECT DISTINCT sent_upc FROM sent) s JOIN item_catalog c
        ON c.upc = s.sent_upc
        OR (regexp_full_match(s.sent_upc, '[0-9]{10}') AND length(c.upc11) = 11 AND c.upc11 LIKE '%' || s.sent_upc
            AND s.sent_upc NOT IN (SELECT upc FROM item_catalog WHERE upc IS NOT NULL))
    WHERE c.upc11 IS NOT NULL
),
one AS (SELECT sent_upc, min(upc11) AS upc11 FROM fitting GROUP BY sent_upc HAVING count(*) = 1)
SELECT s.division, s.sent_upc, o.upc11, s.lines, s.units, s.sales FROM sent s LEFT JOIN one o USING (sent_upc)
