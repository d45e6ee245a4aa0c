-- Per store with an active rack: notes, summed capacities and program ids.
WITH per AS (
    SELECT a.division, a.store,
           sum(l.cd_ay)::DECIMAL(18,2) AS cd_ay, sum(l.cd_sn)::DECIMAL(18,2) AS cd_sn,
           sum(l.lht_ay)::DECIMAL(18,2) AS lht_ay, sum(l.lht_sn)::DECIMAL(18,2) AS lht_sn,
           sum(l.lhd_ay)::DECIMAL(18,2) AS lhd_ay, sum(l.lhd_sn)::DECIMAL(18,2) AS lhd_sn,
           sum(l.lhp_ay)::DECIMAL(18,2) AS lhp_ay, sum(l.lhp_sn)::DECIMAL(18,2) AS lhp_sn,
           sum(l.total_cases)::DECIMAL(18,2) AS total_cases,
           string_agg(a.program_id, ', ' ORDER BY a.program_id) AS programs
    FROM current_assign a LEFT JOIN rack_layouts l USING (program_id)
    WHERE a.activity = 'ACTIVE' GROUP BY a.division, a.store
)
SELECT p.division, p.store, r.notes, p.cd_ay, p.cd_sn, p.lht_ay, p.lht_sn, p.lhd_ay, p.lhd_sn,
       p.lhp_ay, p.lhp_sn, p.total_cases, p.programs
FROM per p LEFT JOIN (SELECT DISTINCT division, store, notes FROM store_roster) r USING (division, store)
