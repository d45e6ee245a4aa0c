-- Week gaps and replays between consecutive valid snapshots of a division and year.
WITH ok AS (SELECT * FROM snap_meta WHERE oy = ey AND ow = 1),
gaps AS (
    SELECT division, source_file, ew - coalesce(lag(ew) OVER (PARTITION BY division, ey ORDER BY ew, source_file), 0) AS d
    FROM ok
)
SELECT division, 'week_gap' AS "check", source_file AS key, d::VARCHAR AS detail FROM gaps WHERE d <> 1
UNION ALL
SELECT division, 'replay', source_file, NULL
FROM (SELECT *, count(*) OVER (PARTITION BY division, ey, ew) AS n FROM ok) WHERE n > 1
