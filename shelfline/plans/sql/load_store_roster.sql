-- Stores with initial, notes and hold flag.
SELECT DISTINCT division, store, initial, notes,
       coalesce(notes IN ('TEMP HOLD', 'CLOSED', ' CLOSED', 'DO NOT SHIP', 'MASKS ONLY', ' MASKS ONLY',
                          'CALL IN ONLY', 'CALL INS ONLY', 'CALL IN ONLY, NO DRESSES',
                          'CALL INS ONLY, NO DRESSES'), false) AS on_hold
FROM store_roster
