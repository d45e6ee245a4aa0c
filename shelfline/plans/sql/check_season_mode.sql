-- Divisions whose settings set a number of season modes other than one.
SELECT division, 'season_mode' AS "check", division AS key,
       (fw_season::INT + ss_season::INT + rolling_ss_fw::INT + rolling_fw_ss::INT)::VARCHAR AS detail
FROM division_settings
WHERE fw_season::INT + ss_season::INT + rolling_ss_fw::INT + rolling_fw_ss::INT <> 1
