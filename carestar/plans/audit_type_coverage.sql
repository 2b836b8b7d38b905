-- Distinct encounter types outside the curated list (exact comparison).
SELECT 'encounter_types_missing' AS check_name,
       CAST(COUNT(*) AS DECIMAL(38, 2)) AS actual,
       CAST(0 AS DECIMAL(38, 2)) AS expected,
       COUNT(*) = 0 AS passed
FROM (SELECT DISTINCT encounter_type FROM encounters) t
WHERE encounter_type IS NULL OR encounter_type NOT IN ('Outpatient', 'Inpatient', 'ER')
