-- Distinct resolved encounter and diagnosis pairs with the lowest sequence.
SELECT ed.encounter_id, ed.diagnosis_id,
       CAST(MIN(ed.diagnosis_sequence) AS SMALLINT) AS diagnosis_sequence,
       MIN(ed.diagnosis_sequence) = 1 AS is_primary
FROM encounter_diagnoses ed
WHERE ed.encounter_id IN (SELECT encounter_id FROM encounters)
  AND ed.diagnosis_id IN (SELECT diagnosis_id FROM diagnoses)
GROUP BY 1, 2
