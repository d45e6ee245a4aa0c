-- New daily scan lines on or after their division's last stored day (cut-off 2024-07-01).
WITH daily AS (
    SELECT *, nullif(lower(regexp_replace(division_label, '[^A-Za-z]', '', 'g')), '') AS division
    FROM scan_feed WHERE feed = 'daily_scan'
), known AS (SELECT * FROM daily WHERE division IN (SELECT division FROM division_settings)),
last AS (SELECT division, max(day) AS last FROM known WHERE loaded_at < TIMESTAMP '2024-07-01 00:00:00' GROUP BY 1)
SELECT DISTINCT ON (source_file, line_no) k.source_file, k.line_no, k.division, k.day
FROM known k LEFT JOIN last l USING (division)
WHERE k.loaded_at >= TIMESTAMP '2024-07-01 00:00:00' AND (l.last IS NULL OR k.day >= l.last)
