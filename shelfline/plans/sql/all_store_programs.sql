-- Distinct store, program, activity and notes across all divisions.
SELECT DISTINCT a.division, a.store, a.program_id, a.activity, r.notes
FROM current_assign a LEFT JOIN (SELECT DISTINCT division, store, notes FROM store_roster) r USING (division, store)
