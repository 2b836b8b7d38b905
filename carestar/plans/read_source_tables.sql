-- Row and declared column counts of the ten source tables.
SELECT 'specialties' AS table_name, COUNT(*) AS row_count, 3 AS column_count FROM specialties
UNION ALL SELECT 'departments', COUNT(*), 4 FROM departments
UNION ALL SELECT 'providers', COUNT(*), 6 FROM providers
UNION ALL SELECT 'diagnoses', COUNT(*), 3 FROM diagnoses
UNION ALL SELECT 'procedures', COUNT(*), 3 FROM procedures
UNION ALL SELECT 'patients', COUNT(*), 6 FROM patients
UNION ALL SELECT 'encounters', COUNT(*), 7 FROM encounters
UNION ALL SELECT 'encounter_diagnoses', COUNT(*), 4 FROM encounter_diagnoses
UNION ALL SELECT 'encounter_procedures', COUNT(*), 4 FROM encounter_procedures
UNION ALL SELECT 'billing', COUNT(*), 6 FROM billing
