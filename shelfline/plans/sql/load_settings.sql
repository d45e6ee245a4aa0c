-- Typed settings of every division with exactly one season mode.
SELECT division, season_mode, transition_year::INT AS transition_year, transition_season,
       ay_time::INT AS ay_time, max_time_replenish::INT AS max_time_replenish,
       return_percentage::DECIMAL(6,2) AS return_percentage, ghost_sales_month::INT AS ghost_sales_month,
       ghost_deliv_month::INT AS ghost_deliv_month, week_lag::INT AS week_lag
FROM valid_settings
