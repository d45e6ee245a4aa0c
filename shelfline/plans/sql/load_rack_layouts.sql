-- Rack layouts: eight capacities and the stated total per program.
SELECT program_id, cd_ay::DECIMAL(18,2) AS cd_ay, cd_sn::DECIMAL(18,2) AS cd_sn,
       lht_ay::DECIMAL(18,2) AS lht_ay, lht_sn::DECIMAL(18,2) AS lht_sn,
       lhd_ay::DECIMAL(18,2) AS lhd_ay, lhd_sn::DECIMAL(18,2) AS lhd_sn,
       lhp_ay::DECIMAL(18,2) AS lhp_ay, lhp_sn::DECIMAL(18,2) AS lhp_sn,
       total_cases::DECIMAL(18,2) AS total_cases
FROM rack_layouts
