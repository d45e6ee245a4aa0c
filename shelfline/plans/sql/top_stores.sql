-- The twenty stores of each division with the highest year-to-date core sales.
WITH agg AS (
    SELECT s.division, s.store,
           sum(sales) FILTER (WHERE core AND store_year = c.y AND store_week <= c.w)::DECIMAL(18,2) AS ytd,
           sum(sales) FILTER (WHERE core AND store_year = c.y - 1 AND store_week <= c.w)::DECIMAL(18,2) AS ly_ytd
    FROM core_sales s JOIN report_ctx c USING (division)
    GROUP BY s.division, s.store
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY division ORDER BY ytd DESC, store) AS rank
    FROM agg WHERE ytd IS NOT NULL
)
SELECT division, rank::INT AS rank, store, ytd, ly_ytd,
       CASE WHEN ytd >= 0 AND ly_ytd > 0 THEN round((ytd - ly_ytd) / ly_ytd, 2) END::DECIMAL(18,2) AS ytd_change
FROM ranked WHERE rank <= 20
