-- Per scan file: rows, lines, repeats, restated, refused and loaded lines.
WITH per_file AS (SELECT source_file, count(*) AS rows FROM scan_feed GROUP BY 1),
versions AS (SELECT DISTINCT source_file, line_no, units, net_amount, loaded_at FROM scan_feed),
per_line AS (SELECT source_file, line_no, count(*) AS n FROM versions GROUP BY ALL),
lines AS (SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE n > 1) AS restated FROM per_line GROUP BY 1),
dist AS (SELECT source_file, count(*) AS d FROM versions GROUP BY 1),
refused AS (
    SELECT source_file, count(*) AS refused FROM scan_norm
    WHERE division IS NULL OR division NOT IN (SELECT division FROM division_settings)
       OR NOT coalesce(regexp_full_match(upc11, '[0-9]{11}'), false)
    GROUP BY 1
)
SELECT p.source_file, p.rows::BIGINT AS rows, l.lines::BIGINT AS lines, (p.rows - d.d)::BIGINT AS repeats,
       l.restated::BIGINT AS restated, coalesce(r.refused, 0)::BIGINT AS refused,
       (l.lines - coalesce(r.refused, 0))::BIGINT AS loaded
FROM per_file p JOIN lines l USING (source_file) JOIN dist d USING (source_file)
LEFT JOIN refused r USING (source_file)
