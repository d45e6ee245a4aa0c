-- Per division of a chain: rounded sales of the year, week and last week, stores, chain total.
WITH first_ctx AS (
    SELECT ds.chain, arg_min(c.y, c.division) AS cy, arg_min(c.w, c.division) AS cw
    FROM report_ctx c JOIN division_settings ds USING (division) GROUP BY ds.chain
), agg AS (
    SELECT ds.chain, s.division,
           round(coalesce(sum(s.sales), 0), 0)::DECIMAL(18,0) AS ytd,
           round(coalesce(sum(s.sales) FILTER (WHERE s.store_week = f.cw), 0), 0)::DECIMAL(18,0) AS wk,
           round(coalesce(sum(s.sales) FILTER (WHERE s.store_week = f.cw - 1), 0), 0)::DECIMAL(18,0) AS prev_wk,
           count(DISTINCT s.store)::BIGINT AS stores,
           count(*) FILTER (WHERE s.store_week IN (f.cw, f.cw - 1)) AS n_weeks
    FROM sales_fact s JOIN division_settings ds ON ds.division = s.division
    JOIN first_ctx f ON f.chain = ds.chain
    WHERE s.store_year = f.cy
    GROUP BY ds.chain, s.division
)
SELECT chain, division, ytd, wk, prev_wk, stores FROM agg WHERE n_weeks > 0
UNION ALL
SELECT chain, NULL, sum(ytd)::DECIMAL(18,0), sum(wk)::DECIMAL(18,0), sum(prev_wk)::DECIMAL(18,0),
       sum(stores)::BIGINT
FROM agg WHERE n_weeks > 0 GROUP BY chain
