-- Scan lines whose label names no known division.
SELECT NULL::VARCHAR AS division, 'division' AS "check", source_file || ':' || line_no AS key,
       division_label AS detail
FROM scan_norm
WHERE division IS NULL OR division NOT IN (SELECT division FROM division_settings)
