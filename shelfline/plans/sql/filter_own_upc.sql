-- Snapshot lines whose UPC lies in the vendor's own range.
SELECT source_file, store, upc, sales_ytd, units_ytd FROM ytd_snapshots
WHERE coalesce(regexp_full_match(upc, '[0-9]{11}'), false)
  AND TRY_CAST(upc AS BIGINT) BETWEEN 40123400000 AND 40123499999
