-- The dimension members each encounter resolves to, -1 or 'Unknown' when not.
SELECT e.encounter_id,
       CASE WHEN pa.patient_id IS NOT NULL THEN e.patient_id ELSE -1 END AS patient_id,
       CASE WHEN pr.provider_id IS NOT NULL THEN e.provider_id ELSE -1 END AS provider_id,
       COALESCE(sp.specialty_id, -1) AS specialty_id,
       CASE WHEN d.department_id IS NOT NULL THEN e.department_id ELSE -1 END AS department_id,
       CASE WHEN e.encounter_type IN ('Outpatient', 'Inpatient', 'ER') THEN e.encounter_type
            ELSE 'Unknown' END AS encounter_type
FROM encounters e
LEFT JOIN patients pa ON pa.patient_id = e.patient_id
LEFT JOIN providers pr ON pr.provider_id = e.provider_id
LEFT JOIN specialties sp ON sp.specialty_id = pr.specialty_id
LEFT JOIN departments d ON d.department_id = e.department_id
