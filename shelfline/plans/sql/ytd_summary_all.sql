-- Year to date over all categories and seasons per division with selling stores and weekly averages.
WITH agg AS (
    SELECT s.division, c.n,
           round(sum(sales) FILTER (WHERE store_year = c.y AND store_week <= c.w), 0) AS ytd,
           round(sum(sales) FILTER (WHERE store_year = c.y - 1 AND store_week <= c.w), 0) AS ly_ytd,
           count(DISTINCT store) FILTER (WHERE store_year = c.y) AS stores
    FROM core_sales s JOIN report_ctx c USING (division)
    GROUP BY s.division, c.n
)
SELECT division, ytd::DECIMAL(18,0) AS ytd, ly_ytd::DECIMAL(18,0) AS ly_ytd,
       CASE WHEN ly_ytd <> 0 THEN ((ytd - ly_ytd)::DECIMAL(38,10) / ly_ytd)::DECIMAL(18,6) END AS change,
       stores::BIGINT AS stores,
       CASE WHEN stores * n <> 0 THEN round(ytd::DECIMAL(38,10) / (stores * n), 0) END::DECIMAL(18,0) AS per_store_week,
       CASE WHEN stores * n <> 0 THEN round(4 * ytd::DECIMAL(38,10) / (stores * n), 0) END::DECIMAL(18,0) AS per_store_period
FROM agg
