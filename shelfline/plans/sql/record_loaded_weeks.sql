-- Retailer weeks each division has loaded: fact weeks and snapshot coverage.
SELECT DISTINCT division, store_year::INT AS store_year, store_week::INT AS store_week FROM (
    SELECT division, store_year, store_week FROM sales_fact
    UNION ALL
    SELECT division, ey, unnest(range(prev_week + 1, ew + 1)) FROM snap_acc
)
