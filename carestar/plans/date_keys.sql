-- yyyyMMdd date keys of admission and discharge, -1 for a missing date.
SELECT encounter_id,
       CAST(strftime(encounter_date, '%Y%m%d') AS INTEGER) AS admit_date_key,
       COALESCE(CAST(strftime(discharge_date, '%Y%m%d') AS INTEGER), -1) AS discharge_date_key
FROM encounters
