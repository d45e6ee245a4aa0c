-- Free rack room per store: active total cases minus cases on hand.
WITH total AS (
    SELECT a.division, a.store, sum(l.total_cases) AS total
    FROM current_assign a LEFT JOIN rack_layouts l USING (program_id)
    WHERE a.activity = 'ACTIVE' GROUP BY ALL
), cases AS (SELECT division, store, sum(case_qty) AS cases FROM on_hand GROUP BY ALL)
SELECT t.division, t.store, t.total::DECIMAL(18,2) AS total, c.cases::DECIMAL(18,2) AS cases,
       (t.total - c.cases)::DECIMAL(18,2) AS room
FROM total t JOIN cases c USING (division, store)
