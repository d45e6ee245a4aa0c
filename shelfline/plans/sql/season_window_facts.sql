-- Enriched facts of valid divisions marked with whether they count toward stock.
SELECT kind, division, store, date, code, qty, counts FROM windowed
