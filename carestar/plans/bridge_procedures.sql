-- Resolved encounter_procedures rows with their procedure date key.
SELECT ep.encounter_procedure_id, ep.encounter_id, ep.procedure_id,
       COALESCE(CAST(strftime(ep.procedure_date, '%Y%m%d') AS INTEGER), -1) AS procedure_date_key
FROM encounter_procedures ep
WHERE ep.encounter_id IN (SELECT encounter_id FROM encounters)
  AND ep.procedure_id IN (SELECT procedure_id FROM procedures)
