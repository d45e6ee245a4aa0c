-- Scan lines restated after first load: first and last version and the unit change.
WITH v AS (SELECT DISTINCT source_file, line_no, units, net_amount, loaded_at FROM scan_feed),
agg AS (
    SELECT source_file, line_no,
           first({'u': units, 'a': net_amount} ORDER BY loaded_at, units, net_amount NULLS FIRST) AS f,
           first({'u': units, 'a': net_amount} ORDER BY loaded_at DESC, units DESC, net_amount DESC NULLS LAST) AS l,
           count(DISTINCT (units, net_amount)) AS pairs
    FROM v GROUP BY ALL
)
SELECT source_file, line_no, f.u::BIGINT AS first_units, l.u::BIGINT AS last_units, f.a AS first_amount,
       l.a AS last_amount, (l.u - f.u)::BIGINT AS delta_units
FROM agg WHERE pairs >= 2
