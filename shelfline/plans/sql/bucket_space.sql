-- Cases on hand, allocated and free space per store, display size and season slot.
WITH cases AS (
    SELECT division, store, display_size, CASE WHEN season = 'AY' THEN 'AY' ELSE 'SN' END AS slot,
           sum(case_qty) AS cases
    FROM on_hand GROUP BY ALL
)
SELECT c.division, c.store, c.display_size, c.slot, c.cases::DECIMAL(18,2) AS cases,
       coalesce(a.capacity, 0)::DECIMAL(18,2) AS allocated,
       (coalesce(a.capacity, 0) - c.cases)::DECIMAL(18,2) AS free
FROM cases c LEFT JOIN active_capacity a USING (division, store, display_size, slot)
