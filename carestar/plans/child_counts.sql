-- Diagnosis and procedure rows per encounter, each counted on its own.
SELECT e.encounter_id,
       CAST(COALESCE(d.n, 0) AS SMALLINT) AS diagnosis_count,
       CAST(COALESCE(p.n, 0) AS SMALLINT) AS procedure_count
FROM encounters e
LEFT JOIN (SELECT encounter_id, COUNT(*) AS n FROM encounter_diagnoses GROUP BY 1) d
       ON d.encounter_id = e.encounter_id
LEFT JOIN (SELECT encounter_id, COUNT(*) AS n FROM encounter_procedures GROUP BY 1) p
       ON p.encounter_id = e.encounter_id
