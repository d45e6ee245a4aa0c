-- Units leave in the order in which they came; one row per day on which units arrive.
WITH moves AS (
    SELECT division, store, item_group, date,
           sum(CASE WHEN kind = 'Invoice' THEN coalesce(qty, 0) ELSE 0 END) AS came,
           sum(CASE kind WHEN 'sale' THEN coalesce(qty, 0) WHEN 'Credit Memo' THEN -coalesce(qty, 0) ELSE 0 END) AS went
    FROM enriched WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY ALL
),
running AS (
    SELECT *, sum(came) OVER w AS total_in, sum(went) OVER w AS total_out FROM moves
    WINDOW w AS (PARTITION BY division, store, item_group ORDER BY date)
),
highs AS (
    SELECT division, store, item_group, date, greatest(0, max(total_in) OVER w) AS high_in, greatest(0, max(total_out) OVER w) AS high_out
    FROM running WINDOW w AS (PARTITION BY division, store, item_group ORDER BY date)
),
arrivals AS (
    SELECT *, coalesce(lag(high_in) OVER (PARTITION BY division, store, item_group ORDER BY date), 0) AS low_in,
           max(high_out) OVER (PARTITION BY division, store, item_group) AS final_out
    FROM highs
),
departures AS (
    SELECT a.division, a.store, a.item_group, a.date, min(h.date) AS left_on
    FROM arrivals a JOIN highs h ON h.division = a.division AND h.store = a.store
         AND h.item_group IS NOT DISTINCT FROM a.item_group AND h.high_out >= a.high_in
    GROUP BY ALL
)
SELECT a.division, a.store, a.item_group, a.date, a.high_in - a.low_in AS delivered,
       greatest(0, least(a.high_in, final_out) - low_in) AS gone,
       a.high_in - a.low_in - greatest(0, least(a.high_in, final_out) - low_in) AS remaining,
       greatest(d.left_on, CASE WHEN d.left_on IS NOT NULL THEN a.date END) AS last_gone,
       date_diff('day', a.date, greatest(d.left_on, CASE WHEN d.left_on IS NOT NULL THEN a.date END)) AS days
FROM arrivals a LEFT JOIN departures d ON d.division = a.division AND d.store = a.store
     AND d.item_group IS NOT DISTINCT FROM a.item_group AND d.date = a.date
WHERE a.high_in > a.low_in
