-- On-hand units per report date and code; headings and blanks drop, repeats add up.
SELECT report_date, split_part(label, ' ', 1) AS code, sum(on_hand)::BIGINT AS on_hand
FROM warehouse_report WHERE on_hand IS NOT NULL GROUP BY ALL
