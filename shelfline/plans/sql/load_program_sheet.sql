-- Dated history of rack assignment changes.
SELECT store_program_id, date_updated, division, store, program_id, activity FROM program_history
