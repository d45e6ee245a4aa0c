-- Assignment ids seen under more than one division and store, with first sighting.
WITH seen AS (
    SELECT store_program_id, division, store, min(sheet_date) AS first_seen FROM program_sheet GROUP BY ALL
)
SELECT store_program_id, division, store, first_seen FROM seen
WHERE store_program_id IN (SELECT store_program_id FROM seen GROUP BY 1 HAVING count(*) > 1)
