-- Top ten item groups of the year by sales per selling store.
WITH in_y AS (
    SELECT s.* FROM sales_fact s JOIN report_ctx c ON c.division = s.division AND s.store_year = c.y
), total AS (SELECT division, sum(sales) AS total FROM in_y GROUP BY division),
rows AS (SELECT i.*, k.item_group, k.season FROM in_y i JOIN item_catalog k USING (code)),
per AS (SELECT division, item_group, season, sum(sales) AS sales FROM rows GROUP BY ALL),
stores AS (SELECT division, item_group, count(DISTINCT store) AS stores FROM rows GROUP BY ALL),
scored AS (
    SELECT p.division, p.item_group, p.season, s.stores,
           ((sign((p.sales * 100)::HUGEINT) * (abs((p.sales * 100)::HUGEINT) // (s.stores) + CASE WHEN 2 * (abs((p.sales * 100)::HUGEINT) % (s.stores)) > (s.stores) THEN 1 WHEN 2 * (abs((p.sales * 100)::HUGEINT) % (s.stores)) = (s.stores) THEN (abs((p.sales * 100)::HUGEINT) // (s.stores)) % 2 ELSE 0 END))::DECIMAL(38,0) / 100)::DECIMAL(18,2) AS per_store,
           ((sign((p.sales * 100)::HUGEINT * 1000) * (abs((p.sales * 100)::HUGEINT * 1000) // ((t.total * 100)::HUGEINT) + CASE WHEN 2 * (abs((p.sales * 100)::HUGEINT * 1000) % ((t.total * 100)::HUGEINT)) >= ((t.total * 100)::HUGEINT) THEN 1 ELSE 0 END))::DECIMAL(38,0) / 1000)::DECIMAL(18,3) AS share
    FROM per p JOIN stores s USING (division, item_group) JOIN total t USING (division)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY division ORDER BY per_store DESC, item_group, season) AS rank
    FROM scored
)
SELECT division, rank::INT AS rank, item_group, season, per_store, share, stores::BIGINT AS stores
FROM ranked WHERE rank <= 10
