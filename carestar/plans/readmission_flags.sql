-- 30-day readmission flag of discharged inpatient stays and whole days to the
-- next encounter of the same patient.
WITH n AS (
    SELECT e.encounter_id, e.encounter_type, e.discharge_date,
           (SELECT MIN(o.encounter_date) FROM encounters o
            WHERE o.patient_id = e.patient_id AND o.encounter_id <> e.encounter_id
              AND o.encounter_date > e.discharge_date) AS nxt
    FROM encounters e
)
SELECT encounter_id,
       COALESCE(encounter_type = 'Inpatient' AND discharge_date IS NOT NULL AND nxt IS NOT NULL
                AND nxt <= discharge_date + INTERVAL 30 DAY, FALSE) AS is_readmit_30d,
       CAST((epoch_us(nxt) - epoch_us(discharge_date)) // 86400000000 AS INTEGER)
           AS days_to_next_encounter
FROM n
