-- Stores whose on-hand rows show no sales at all.
SELECT division, store, count(*)::BIGINT AS groups, sum(on_hand)::BIGINT AS on_hand
FROM on_hand GROUP BY division, store HAVING sum(total_sales) = 0
