-- Item code of each sold UPC at a store: delivery history first, else the catalog.
SELECT division, store, upc11, code, source FROM scan_codes
