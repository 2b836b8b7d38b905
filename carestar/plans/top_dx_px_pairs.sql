-- The 20 diagnosis and procedure label pairs on the most distinct encounters.
WITH d AS (
    SELECT ed.encounter_id, dx.icd10_code, dx.icd10_description
    FROM encounter_diagnoses ed JOIN diagnoses dx ON dx.diagnosis_id = ed.diagnosis_id
    WHERE ed.encounter_id IS NOT NULL
), p AS (
    SELECT ep.encounter_id, px.cpt_code, px.cpt_description
    FROM encounter_procedures ep JOIN procedures px ON px.procedure_id = ep.procedure_id
    WHERE ep.encounter_id IS NOT NULL
)
SELECT icd10_code, icd10_description, cpt_code, cpt_description,
       COUNT(DISTINCT d.encounter_id) AS encounter_count
FROM d JOIN p ON p.encounter_id = d.encounter_id
GROUP BY 1, 2, 3, 4
ORDER BY encounter_count DESC, icd10_code ASC NULLS LAST, cpt_code ASC NULLS LAST,
         icd10_description ASC NULLS LAST, cpt_description ASC NULLS LAST
LIMIT 20
