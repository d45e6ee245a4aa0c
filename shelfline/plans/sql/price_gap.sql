-- Store item groups selling on average at least 1 below retail.
WITH avg AS (
    SELECT s.division, s.store, c.item_group, sum(s.sales) AS s, sum(s.qty) AS q
    FROM sales_fact s JOIN item_catalog c USING (code) WHERE s.qty > 0 GROUP BY ALL
), retail AS (
    SELECT p.division, c.item_group, (2 * max(p.store_price))::DECIMAL(18,2) AS retail
    FROM prices p JOIN item_catalog c USING (code) WHERE p.store_price < 999 GROUP BY ALL
)
SELECT a.division, a.store, a.item_group, ((sign(a.s) * ((abs((a.s * 100)::HUGEINT) * 20000 // a.q + 1) // 2))::DECIMAL(38,0) / 1000000)::DECIMAL(18,6) AS avg_price, r.retail,
       (r.retail - ((sign(a.s) * ((abs((a.s * 100)::HUGEINT) * 20000 // a.q + 1) // 2))::DECIMAL(38,0) / 1000000)::DECIMAL(18,6))::DECIMAL(18,6) AS gap
FROM avg a JOIN retail r USING (division, item_group)
WHERE r.retail - ((sign(a.s) * ((abs((a.s * 100)::HUGEINT) * 20000 // a.q + 1) // 2))::DECIMAL(38,0) / 1000000)::DECIMAL(18,6) >= 1
