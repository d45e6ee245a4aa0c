-- Snapshot files that do not start at week 1 of their end year.
SELECT division, 'origin' AS "check", source_file AS key, origin_label AS detail
FROM snap_meta WHERE NOT coalesce(oy = ey AND ow = 1, false)
