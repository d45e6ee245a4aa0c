-- Shared derived tables for the reference SQL of the queries, written for
-- DuckDB over the raw tables registered as views under their own names.
-- Each query's SQL is appended after these common table expressions.
valid_settings AS (
    SELECT *,
           CASE WHEN fw_season THEN 'FW_Season' WHEN ss_season THEN 'SS_Season'
                WHEN rolling_ss_fw THEN 'Rolling_SS_FW' ELSE 'Rolling_FW_SS' END AS season_mode
    FROM division_settings
    WHERE fw_season::INT + ss_season::INT + rolling_ss_fw::INT + rolling_fw_ss::INT = 1
),
scan_latest AS (
    SELECT * FROM scan_feed
    QUALIFY row_number() OVER (PARTITION BY source_file, line_no
                               ORDER BY loaded_at DESC, units DESC, net_amount DESC NULLS LAST,
                                        feed NULLS LAST, division_label NULLS LAST, store NULLS LAST,
                                        day NULLS LAST, store_year NULLS LAST, store_week NULLS LAST,
                                        upc NULLS LAST) = 1
),
scan_norm AS (
    SELECT s.*,
           nullif(lower(regexp_replace(division_label, '[^A-Za-z]', '', 'g')), '') AS division,
           trim(upc, ' ') AS upc11
    FROM scan_latest s
),
scan_ok AS (
    SELECT * FROM scan_norm
    WHERE division IN (SELECT division FROM division_settings)
      AND coalesce(regexp_full_match(upc11, '[0-9]{11}'), false)
),
ledger_base AS (
    SELECT l.*,
           replace(regexp_extract(CASE WHEN strpos(memo, ' / ') > 0
                                       THEN substr(memo, 1, strpos(memo, ' / ') - 1) ELSE memo END,
                                  '[0-9-]+', 0), '-', '') AS upc_p,
           lower(trim(CASE WHEN len(string_split(name, ':')) >= 3 THEN string_split(name, ':')[2]
                           ELSE string_split(name, ':')[1] END)) AS alias_key
    FROM ledger_lines l
    WHERE txn_type IN ('Invoice', 'Credit Memo')
),
ledger_parsed AS (
    SELECT b.source_file, b.line_no, ds.division,
           TRY_CAST(nullif(regexp_extract(b.name, '[0-9]+', 0), '') AS BIGINT) AS store,
           b.txn_type AS type,
           try_strptime(b.txn_date, '%m/%d/%Y')::DATE AS date,
           b.upc_p AS upc,
           split_part(b.item, ' ', 1) AS code,
           b.num, b.qty
    FROM ledger_base b
    LEFT JOIN division_settings ds ON lower(trim(ds.ledger_alias)) = b.alias_key
    WHERE coalesce(regexp_full_match(b.upc_p, '[0-9]{12}'), false)
),
bad_transition AS (
    SELECT division FROM division_settings
    WHERE NOT coalesce((transition_season = 'FW' AND (fw_season OR rolling_ss_fw))
                    OR (transition_season = 'SS' AND (ss_season OR rolling_fw_ss)), false)
),
season_bad AS (
    SELECT p.source_file, p.line_no, p.division, p.code
    FROM ledger_parsed p JOIN valid_settings v ON v.division = p.division
    WHERE p.type = 'Invoice'
      AND ((v.fw_season AND regexp_extract(p.code, '[^-]*$', 0) = 'SS')
        OR (v.ss_season AND regexp_extract(p.code, '[^-]*$', 0) = 'FW'))
),
ledger_accepted AS (
    SELECT p.* FROM ledger_parsed p
    WHERE p.division IS NOT NULL
      AND p.division NOT IN (SELECT division FROM bad_transition)
      AND NOT coalesce(p.type = 'Credit Memo' AND p.qty > 0, false)
      AND (p.source_file, p.line_no) NOT IN (SELECT (source_file, line_no) FROM season_bad)
),
delivery_file AS (
    SELECT source_file, division, store, type, date, upc, code, num, sum(qty) AS qty
    FROM ledger_accepted GROUP BY ALL
),
deliveries AS (
    SELECT d.division, d.store, d.type, d.date, d.upc, d.code, d.num, d.qty::BIGINT AS qty,
           ds.transition_year, ds.transition_season
    FROM delivery_file d JOIN division_settings ds USING (division)
    QUALIFY row_number() OVER (PARTITION BY d.division, d.store, d.type, d.date, d.upc, d.code, d.num
                               ORDER BY d.source_file DESC) = 1
),
code_by_store AS (
    SELECT division, store, substr(upc, 1, 11) AS upc11, code
    FROM ledger_parsed
    WHERE division IS NOT NULL AND store IS NOT NULL AND code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY division, store, substr(upc, 1, 11)
                               ORDER BY date DESC NULLS LAST, code DESC) = 1
),
code_by_catalog AS (
    SELECT upc11, min(code) AS code FROM item_catalog GROUP BY upc11
),
scan_codes AS (
    SELECT k.division, k.store, k.upc11, coalesce(s.code, c.code) AS code,
           CASE WHEN s.code IS NOT NULL THEN 'delivery' WHEN c.code IS NOT NULL THEN 'catalog' END AS source
    FROM (SELECT DISTINCT division, store, upc11 FROM scan_ok) k
    LEFT JOIN code_by_store s USING (division, store, upc11)
    LEFT JOIN code_by_catalog c USING (upc11)
),
scan_sales AS (
    SELECT o.division, o.store, o.day AS date, o.upc11,
           max(o.store_year)::INT AS store_year, max(o.store_week)::INT AS store_week,
           f.vendor_year, f.vendor_week, k.code,
           (CASE WHEN count(o.net_amount) = count(*) THEN sum(o.net_amount) END)::DECIMAL(18,2) AS sales,
           sum(o.units)::BIGINT AS qty, ds.transition_year, ds.transition_season
    FROM scan_ok o
    JOIN scan_codes k USING (division, store, upc11)
    LEFT JOIN fiscal_days f ON f.date = o.day
    JOIN division_settings ds ON ds.division = o.division
    WHERE k.code IS NOT NULL
    GROUP BY o.division, o.store, o.day, o.upc11, f.vendor_year, f.vendor_week, k.code,
             ds.transition_year, ds.transition_season
),
snap_files AS (
    SELECT source_file, min(division_label) AS division_label, min(origin_label) AS origin_label,
           min(end_label) AS end_label
    FROM ytd_snapshots GROUP BY source_file
),
snap_meta AS (
    SELECT source_file,
           nullif(lower(regexp_replace(division_label, '[^A-Za-z]', '', 'g')), '') AS division,
           TRY_CAST(nullif(regexp_extract(origin_label, '([0-9]{4})([0-9]{2})', 1), '') AS INT) AS oy,
           TRY_CAST(nullif(regexp_extract(origin_label, '([0-9]{4})([0-9]{2})', 2), '') AS INT) AS ow,
           TRY_CAST(nullif(regexp_extract(end_label, '([0-9]{4})([0-9]{2})', 1), '') AS INT) AS ey,
           TRY_CAST(nullif(regexp_extract(end_label, '([0-9]{4})([0-9]{2})', 2), '') AS INT) AS ew,
           origin_label, end_label, division_label
    FROM snap_files
),
snap_ok AS (
    SELECT * FROM snap_meta
    WHERE oy = ey AND ow = 1 AND division IS NOT NULL AND ey IS NOT NULL AND ew IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY division, ey, ew ORDER BY source_file) = 1
),
snap_acc AS (
    SELECT *, lag(source_file) OVER w AS prev_file, coalesce(lag(ew) OVER w, 0) AS prev_week
    FROM snap_ok WINDOW w AS (PARTITION BY division, ey ORDER BY ew)
),
snap_lines AS (
    SELECT source_file, store, upc, sum(sales_ytd) AS s, sum(units_ytd) AS u
    FROM ytd_snapshots
    WHERE store IS NOT NULL AND upc <> 'TOTAL'
      AND coalesce(regexp_full_match(upc, '[0-9]{11}'), false)
      AND TRY_CAST(upc AS BIGINT) BETWEEN 40123400000 AND 40123499999
    GROUP BY ALL
),
snap_weekly AS (
    SELECT a.division, a.ey, a.ew, c.store, c.upc,
           (c.s - coalesce(p.s, 0))::DECIMAL(18,2) AS sales, (c.u - coalesce(p.u, 0))::BIGINT AS qty
    FROM snap_acc a
    JOIN snap_lines c ON c.source_file = a.source_file
    LEFT JOIN snap_lines p ON p.source_file = a.prev_file AND p.store = c.store AND p.upc = c.upc
    WHERE (c.s - coalesce(p.s, 0)) <> 0 OR (c.u - coalesce(p.u, 0)) <> 0
),
snap_codes AS (
    SELECT k.division, k.store, k.upc11, coalesce(s.code, c.code) AS code
    FROM (SELECT DISTINCT division, store, upc AS upc11 FROM snap_weekly) k
    LEFT JOIN code_by_store s USING (division, store, upc11)
    LEFT JOIN code_by_catalog c USING (upc11)
),
week_end AS (
    SELECT vendor_year, vendor_week, max(date) AS date FROM fiscal_days GROUP BY ALL
),
snapshot_sales AS (
    SELECT w.division, w.store, e.date, w.upc AS upc11, w.ey AS store_year, w.ew AS store_week,
           f.vendor_year, f.vendor_week, k.code, w.sales, w.qty,
           ds.transition_year, ds.transition_season
    FROM snap_weekly w
    LEFT JOIN week_end e ON e.vendor_year = w.ey AND e.vendor_week = w.ew
    JOIN snap_codes k ON k.division = w.division AND k.store = w.store AND k.upc11 = w.upc
    LEFT JOIN fiscal_days f ON f.date = e.date
    JOIN division_settings ds ON ds.division = w.division
    WHERE k.code IS NOT NULL
),
sales_fact AS (
    SELECT division, store, date, upc11, store_year, store_week, vendor_year, vendor_week, code,
           sales, qty, transition_year, transition_season FROM scan_sales
    UNION ALL
    SELECT division, store, date, upc11, store_year, store_week, vendor_year, vendor_week, code,
           sales, qty, transition_year, transition_season FROM snapshot_sales
),
facts AS (
    SELECT 'sale' AS kind, division, store, date, code, qty, transition_year, transition_season
    FROM sales_fact
    UNION ALL
    SELECT type, division, store, date, code, qty, transition_year, transition_season FROM deliveries
),
enriched AS (
    SELECT f.*, c.item_group, c.season, c.category, c.display_size, c.case_size
    FROM facts f JOIN item_catalog c USING (code)
),
latest_delivery AS (
    SELECT division, max(date) AS latest FROM deliveries GROUP BY division
),
windowed AS (
    SELECT e.*,
           coalesce(e.date >= make_date(year(l.latest) - v.ay_time, 1, 1), false)
           AND (e.season = 'AY' OR coalesce(CASE v.season_mode
               WHEN 'FW_Season' THEN (e.season, e.transition_year, e.transition_season) = ('FW', v.transition_year, 'FW')
                   OR (e.kind = 'sale' AND (e.season, e.transition_year, e.transition_season) = ('SS', v.transition_year, 'FW'))
               WHEN 'SS_Season' THEN (e.season, e.transition_year, e.transition_season) = ('SS', v.transition_year, 'SS')
                   OR (e.kind = 'sale' AND (e.season, e.transition_year, e.transition_season) = ('FW', v.transition_year, 'SS'))
               WHEN 'Rolling_SS_FW' THEN (e.season, e.transition_year, e.transition_season) = ('SS', v.transition_year, 'SS')
                   OR (e.season, e.transition_year, e.transition_season) = ('FW', v.transition_year, 'FW')
               WHEN 'Rolling_FW_SS' THEN (e.season, e.transition_year, e.transition_season) = ('SS', v.transition_year, 'SS')
                   OR (e.season, e.transition_year, e.transition_season) = ('FW', v.transition_year - 1, 'FW')
               END, false)) AS counts
    FROM enriched e
    JOIN valid_settings v ON v.division = e.division
    LEFT JOIN latest_delivery l ON l.division = e.division
),
mixed AS (
    SELECT item_group FROM item_catalog GROUP BY item_group
    HAVING count(DISTINCT case_size) > 1 OR count(DISTINCT season) > 1 OR count(DISTINCT display_size) > 1
),
group_attrs AS (
    SELECT item_group, min(display_size) AS display_size, min(season) AS season,
           min(case_size)::INT AS case_size
    FROM item_catalog WHERE item_group NOT IN (SELECT item_group FROM mixed) GROUP BY item_group
),
stock_parts AS (
    SELECT division, store, item_group,
           sum(CASE WHEN kind = 'Invoice' AND category NOT IN ('Accessory', 'GM', 'Scrub', 'Rack') THEN qty END) AS deliveries,
           sum(CASE WHEN kind = 'Credit Memo' AND category NOT IN ('Accessory', 'GM', 'Scrub', 'Rack') THEN qty END) AS credit,
           sum(CASE WHEN kind = 'sale' AND category NOT IN ('Accessory', 'GM', 'Rack') THEN qty END) AS total_sales,
           bool_or(kind IN ('Invoice', 'Credit Memo') AND category NOT IN ('Accessory', 'GM', 'Scrub', 'Rack')) AS has_delivery
    FROM windowed WHERE counts GROUP BY ALL
),
adjustment_totals AS (
    SELECT division, store, item_group, sum(qty) AS adjustment FROM stock_corrections GROUP BY ALL
),
on_hand_base AS (
    SELECT p.division, p.store, p.item_group, g.display_size, g.season, g.case_size,
           coalesce(p.deliveries, 0)::BIGINT AS deliveries, coalesce(p.credit, 0)::BIGINT AS credit,
           coalesce(p.total_sales, 0)::BIGINT AS total_sales, coalesce(a.adjustment, 0)::BIGINT AS adjustment
    FROM stock_parts p
    JOIN group_attrs g USING (item_group)
    LEFT JOIN adjustment_totals a USING (division, store, item_group)
    WHERE p.has_delivery
),
on_hand AS (
    SELECT *, (deliveries + credit - total_sales + adjustment)::BIGINT AS on_hand,
           CASE WHEN deliveries + credit - total_sales + adjustment <= 0 THEN 0::DECIMAL(18,2)
                ELSE ((200 * (deliveries + credit - total_sales + adjustment) + case_size) // (2 * case_size))::DECIMAL(18,0) / 100
           END::DECIMAL(18,2) AS case_qty
    FROM on_hand_base
),
report_ctx AS (
    SELECT y.division, y.y, w.w - ds.week_lag AS w, w.n
    FROM (SELECT division, max(vendor_year) AS y FROM sales_fact GROUP BY division) y
    JOIN (SELECT s.division, arg_max(s.store_week, s.date) AS w, count(DISTINCT s.store_week) AS n
          FROM sales_fact s JOIN (SELECT division, max(vendor_year) AS y FROM sales_fact GROUP BY division) m
            ON m.division = s.division AND s.store_year = m.y GROUP BY s.division) w USING (division)
    JOIN division_settings ds USING (division)
),
core_sales AS (
    SELECT s.*, coalesce(c.category NOT IN ('Accessory', 'GM', 'Scrub')
                         AND c.season IN ('AY', 'SS', 'FW'), false) AS core
    FROM sales_fact s LEFT JOIN item_catalog c USING (code)
),
sheet_rows AS (
    SELECT DISTINCT sheet_date, division, store_program_id, store, program_id, activity FROM program_sheet
),
sheet_origin AS (
    SELECT store_program_id, arg_min(division, (sheet_date, division, store)) AS o_div,
           arg_min(store, (sheet_date, division, store)) AS o_store
    FROM sheet_rows GROUP BY store_program_id
),
sheet_move AS (
    SELECT r.store_program_id, min(r.sheet_date) AS moved
    FROM sheet_rows r JOIN sheet_origin o USING (store_program_id)
    WHERE r.division <> o.o_div OR r.store <> o.o_store
    GROUP BY r.store_program_id
),
sheet_kept AS (
    SELECT r.* FROM sheet_rows r LEFT JOIN sheet_move m USING (store_program_id)
    WHERE m.moved IS NULL OR r.sheet_date < m.moved
),
sheet_per_date AS (
    SELECT store_program_id, sheet_date, division, store, program_id, activity
    FROM sheet_kept
    QUALIFY row_number() OVER (PARTITION BY store_program_id, sheet_date, division, store
                               ORDER BY program_id DESC NULLS LAST, activity DESC NULLS LAST) = 1
),
program_history AS (
    SELECT store_program_id, sheet_date AS date_updated, division, store, program_id, activity
    FROM (SELECT *, lag(program_id) OVER w AS p_prog, lag(activity) OVER w AS p_act,
                 row_number() OVER w AS k
          FROM sheet_per_date WINDOW w AS (PARTITION BY store_program_id ORDER BY sheet_date))
    WHERE k = 1 OR p_prog IS DISTINCT FROM program_id OR p_act IS DISTINCT FROM activity
),
current_assign AS (
    SELECT store_program_id, division, store, program_id, activity
    FROM program_history
    QUALIFY row_number() OVER (PARTITION BY store_program_id ORDER BY date_updated DESC) = 1
),
capacity_long AS (
    SELECT program_id, display_size, slot, capacity::DECIMAL(18,2) AS capacity FROM (
        SELECT program_id, 'Carded' AS display_size, 'AY' AS slot, cd_ay AS capacity FROM rack_layouts
        UNION ALL SELECT program_id, 'Carded', 'SN', cd_sn FROM rack_layouts
        UNION ALL SELECT program_id, 'Long Hanging Top', 'AY', lht_ay FROM rack_layouts
        UNION ALL SELECT program_id, 'Long Hanging Top', 'SN', lht_sn FROM rack_layouts
        UNION ALL SELECT program_id, 'Long Hanging Dress', 'AY', lhd_ay FROM rack_layouts
        UNION ALL SELECT program_id, 'Long Hanging Dress', 'SN', lhd_sn FROM rack_layouts
        UNION ALL SELECT program_id, 'Long Hanging Pants', 'AY', lhp_ay FROM rack_layouts
        UNION ALL SELECT program_id, 'Long Hanging Pants', 'SN', lhp_sn FROM rack_layouts)
),
active_capacity AS (
    SELECT a.division, a.store, l.display_size, l.slot, sum(l.capacity) AS capacity
    FROM current_assign a JOIN capacity_long l USING (program_id)
    WHERE a.activity = 'ACTIVE' GROUP BY ALL
),
group_dates AS (
    SELECT division, store, item_group,
           max(date) FILTER (WHERE kind = 'sale') AS last_sale,
           max(date) FILTER (WHERE kind IN ('Invoice', 'Credit Memo')) AS last_delivery
    FROM enriched GROUP BY ALL
),
inventory_age AS (
    SELECT o.*, g.last_sale, g.last_delivery, coalesce(sp.space, 0)::DECIMAL(18,2) AS space,
           CASE WHEN coalesce(sp.space, 0) <> 0 THEN (o.case_qty / sp.space)::DECIMAL(18,6) END AS fill
    FROM on_hand o
    LEFT JOIN group_dates g USING (division, store, item_group)
    LEFT JOIN (SELECT division, store, display_size, sum(capacity) AS space FROM active_capacity GROUP BY ALL) sp
        USING (division, store, display_size)
),
prices AS (
    SELECT substr(name, 7) AS division, split_part(item, ' ', 1) AS code, value::DECIMAL(18,2) AS store_price
    FROM (UNPIVOT price_sheet ON COLUMNS('^price_') INTO NAME name VALUE value)
    WHERE value IS NOT NULL
),
warehouse_stock AS (
    SELECT code, arg_max(on_hand, report_date) AS on_hand, max(report_date) AS report_date
    FROM (SELECT report_date, split_part(label, ' ', 1) AS code, sum(on_hand) AS on_hand
          FROM warehouse_report WHERE on_hand IS NOT NULL GROUP BY ALL)
    WHERE code IN (SELECT code FROM item_catalog) GROUP BY code
),
approved AS (
    SELECT p.division, p.code, c.display_size, c.item_group, p.store_price, w.on_hand::BIGINT AS on_hand,
           c.case_size::INT AS case_size, c.season,
           (w.on_hand // c.case_size + CASE WHEN 2 * (w.on_hand % c.case_size) > c.case_size THEN 1
                 WHEN 2 * (w.on_hand % c.case_size) = c.case_size THEN (w.on_hand // c.case_size) % 2
                 ELSE 0 END)::BIGINT AS cases
    FROM prices p JOIN warehouse_stock w USING (code) JOIN item_catalog c USING (code)
    WHERE p.store_price < 999
)
