-- Per division, display size and season: the group of the best-stocked code of a pool of two or more.
WITH pool AS (
    SELECT a.* FROM approved a JOIN division_settings ds USING (division) WHERE a.cases > ds.cases_on_hand
)
SELECT division, display_size, season, arg_max(item_group, (cases, -rank_code)) AS item_group,
       count(*)::BIGINT AS pool
FROM (SELECT *, dense_rank() OVER (PARTITION BY division, display_size, season ORDER BY code) AS rank_code FROM pool)
GROUP BY division, display_size, season HAVING count(*) >= 2
