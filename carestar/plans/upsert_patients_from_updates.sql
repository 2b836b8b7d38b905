-- Patients with the latest image of each patient applied (NULLs overwrite).
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY changed_at DESC) AS rn
        FROM patient_updates) WHERE rn = 1
)
SELECT p.patient_id, p.first_name, p.last_name, p.date_of_birth, p.gender, p.mrn
FROM patients p WHERE p.patient_id NOT IN (SELECT patient_id FROM latest)
UNION ALL
SELECT patient_id, first_name, last_name, date_of_birth, gender, mrn FROM latest
