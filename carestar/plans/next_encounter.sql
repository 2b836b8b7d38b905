-- Earliest start of another encounter of the same patient strictly after discharge.
SELECT e.encounter_id,
       (SELECT MIN(o.encounter_date) FROM encounters o
        WHERE o.patient_id = e.patient_id AND o.encounter_id <> e.encounter_id
          AND o.encounter_date > e.discharge_date) AS next_encounter_date
FROM encounters e
