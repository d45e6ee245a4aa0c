-- Stock with no sales and no delivery in the 21 days up to the division's latest delivery.
WITH latest AS (SELECT division, max(date) AS latest FROM deliveries GROUP BY division),
per_group AS (
    SELECT e.division, e.store, e.item_group, max(e.date) AS last_shipped,
           bool_or(e.date BETWEEN l.latest - INTERVAL 20 DAY AND l.latest) AS recent
    FROM enriched e JOIN latest l USING (division) WHERE e.kind <> 'sale' GROUP BY ALL
)
SELECT o.division, o.store, o.item_group, o.display_size, o.season, o.case_size, o.deliveries, o.credit,
       o.total_sales, o.adjustment, o.on_hand, o.case_qty, g.last_shipped,
       round((DATE '2024-12-29' - g.last_shipped)::DECIMAL(18,6) / 7, 0)::INT AS weeks
FROM on_hand o LEFT JOIN per_group g USING (division, store, item_group)
WHERE o.total_sales = 0 AND NOT coalesce(g.recent, false)
