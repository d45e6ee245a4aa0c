-- Offsets that reverse earlier write-offs as real credit memos arrive.
WITH memos AS (
    SELECT d.division, d.store, d.date, d.upc, d.code, d.num, coalesce(d.qty, 0) AS qty, c.item_group
    FROM deliveries d LEFT JOIN item_catalog c USING (code) WHERE d.type = 'Credit Memo'
), totals AS (SELECT division, store, item_group, sum(qty) AS s0 FROM stock_corrections GROUP BY ALL),
run AS (
    SELECT m.*, t.s0,
           sum(-m.qty) OVER (PARTITION BY m.division, m.store, m.item_group ORDER BY m.date, m.num, m.code, m.upc
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
    FROM memos m JOIN totals t USING (division, store, item_group)
)
SELECT division, store, item_group, date, num, code,
       (least(s0 + c, 0) - CASE WHEN row_number() OVER (PARTITION BY division, store, item_group ORDER BY date, num, code, upc) = 1
                                THEN s0 ELSE least(s0 + c + qty, 0) END)::BIGINT AS offset
FROM run
