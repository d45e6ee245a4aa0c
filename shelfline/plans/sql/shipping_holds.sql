-- Stores whose note equals one of the hold notes exactly.
SELECT DISTINCT division, store, notes FROM store_roster
WHERE notes IN ('TEMP HOLD', 'CLOSED', ' CLOSED', 'DO NOT SHIP', 'MASKS ONLY', ' MASKS ONLY',
                'CALL IN ONLY', 'CALL INS ONLY', 'CALL IN ONLY, NO DRESSES', 'CALL INS ONLY, NO DRESSES')
