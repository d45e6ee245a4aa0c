-- Buckets with free space, their threshold and visiting rank.
WITH b AS (
    SELECT c.division, c.store, c.display_size, c.slot, coalesce(a.capacity, 0) AS allocated,
           (coalesce(a.capacity, 0) - c.cases)::DECIMAL(18,2) AS free
    FROM (SELECT division, store, display_size, CASE WHEN season = 'AY' THEN 'AY' ELSE 'SN' END AS slot,
                 sum(case_qty) AS cases FROM on_hand GROUP BY ALL) c
    LEFT JOIN active_capacity a USING (division, store, display_size, slot)
), t AS (
    SELECT b.*, ds.transition_season,
           coalesce(CASE WHEN least(b.allocated, 3) IN (1, 2, 3) THEN
               CASE b.display_size
                   WHEN 'Carded' THEN [ds.carded_1, ds.carded_2, ds.carded_3][least(b.allocated, 3)::INT]
                   WHEN 'Long Hanging Top' THEN [ds.top_1, ds.top_2, ds.top_3][least(b.allocated, 3)::INT]
                   WHEN 'Long Hanging Dress' THEN [ds.dress_1, ds.dress_2, ds.dress_3][least(b.allocated, 3)::INT]
               END END, 10)::DECIMAL(18,2) AS threshold
    FROM b LEFT JOIN division_settings ds USING (division)
    WHERE b.free >= 0
)
SELECT division, store, display_size, slot, CASE WHEN slot = 'AY' THEN 'AY' ELSE transition_season END AS season,
       free, threshold, free >= threshold AS is_open,
       row_number() OVER (PARTITION BY division, store ORDER BY free DESC, display_size, slot)::INT AS rank
FROM t
