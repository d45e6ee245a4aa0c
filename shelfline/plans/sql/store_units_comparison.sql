-- Core units per store: this week, last week, same week last year, year to date, changes.
WITH agg AS (
    SELECT s.division, s.store,
           sum(qty) FILTER (WHERE core AND store_year = c.y AND store_week = c.w)::BIGINT AS wk,
           sum(qty) FILTER (WHERE core AND store_year = c.y AND store_week = c.w - 1)::BIGINT AS prev_wk,
           sum(qty) FILTER (WHERE core AND store_year = c.y - 1 AND store_week = c.w)::BIGINT AS ly_wk,
           sum(qty) FILTER (WHERE core AND store_year = c.y AND store_week <= c.w)::BIGINT AS ytd,
           sum(qty) FILTER (WHERE core AND store_year = c.y - 1 AND store_week <= c.w)::BIGINT AS ly_ytd
    FROM core_sales s JOIN report_ctx c USING (division)
    GROUP BY s.division, s.store
)
SELECT division, store, wk, prev_wk, ly_wk, ytd, ly_ytd,
       CASE WHEN wk >= 0 AND ly_wk > 0 THEN round((wk - ly_wk)::DECIMAL(38,10) / ly_wk, 2) END::DECIMAL(18,2) AS wk_change,
       CASE WHEN wk >= 0 AND prev_wk > 0 THEN round((wk - prev_wk)::DECIMAL(38,10) / prev_wk, 2) END::DECIMAL(18,2) AS prev_change,
       CASE WHEN ytd >= 0 AND ly_ytd > 0 THEN round((ytd - ly_ytd)::DECIMAL(38,10) / ly_ytd, 2) END::DECIMAL(18,2) AS ytd_change
FROM agg
