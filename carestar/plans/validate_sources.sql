-- Constraint violations of the ten source tables: duplicate or NULL primary
-- keys (every copy counted), repeated MRNs, values longer than the column
-- width in characters, and non-null references without a parent row.
SELECT table_name, check_name, column_name, CAST(violations AS BIGINT) AS violations
FROM (
SELECT 'specialties', 'primary_key', 'specialty_id', COALESCE(SUM(n) FILTER (WHERE specialty_id IS NULL OR n > 1), 0)
  FROM (SELECT specialty_id, COUNT(*) AS n FROM specialties GROUP BY 1)
UNION ALL
SELECT 'specialties', 'length', 'specialty_name', COUNT(*) FILTER (WHERE length(specialty_name) > 100) FROM specialties
UNION ALL
SELECT 'specialties', 'length', 'specialty_code', COUNT(*) FILTER (WHERE length(specialty_code) > 10) FROM specialties
UNION ALL
SELECT 'departments', 'primary_key', 'department_id', COALESCE(SUM(n) FILTER (WHERE department_id IS NULL OR n > 1), 0)
  FROM (SELECT department_id, COUNT(*) AS n FROM departments GROUP BY 1)
UNION ALL
SELECT 'departments', 'length', 'department_name', COUNT(*) FILTER (WHERE length(department_name) > 100) FROM departments
UNION ALL
SELECT 'providers', 'primary_key', 'provider_id', COALESCE(SUM(n) FILTER (WHERE provider_id IS NULL OR n > 1), 0)
  FROM (SELECT provider_id, COUNT(*) AS n FROM providers GROUP BY 1)
UNION ALL
SELECT 'providers', 'length', 'first_name', COUNT(*) FILTER (WHERE length(first_name) > 100) FROM providers
UNION ALL
SELECT 'providers', 'length', 'last_name', COUNT(*) FILTER (WHERE length(last_name) > 100) FROM providers
UNION ALL
SELECT 'providers', 'length', 'credential', COUNT(*) FILTER (WHERE length(credential) > 20) FROM providers
UNION ALL
SELECT 'providers', 'foreign_key', 'specialty_id', COUNT(*) FROM providers
  WHERE specialty_id IS NOT NULL AND specialty_id NOT IN (SELECT specialty_id FROM specialties WHERE specialty_id IS NOT NULL)
UNION ALL
SELECT 'providers', 'foreign_key', 'department_id', COUNT(*) FROM providers
  WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL)
UNION ALL
SELECT 'diagnoses', 'primary_key', 'diagnosis_id', COALESCE(SUM(n) FILTER (WHERE diagnosis_id IS NULL OR n > 1), 0)
  FROM (SELECT diagnosis_id, COUNT(*) AS n FROM diagnoses GROUP BY 1)
UNION ALL
SELECT 'diagnoses', 'length', 'icd10_code', COUNT(*) FILTER (WHERE length(icd10_code) > 10) FROM diagnoses
UNION ALL
SELECT 'diagnoses', 'length', 'icd10_description', COUNT(*) FILTER (WHERE length(icd10_description) > 200) FROM diagnoses
UNION ALL
SELECT 'procedures', 'primary_key', 'procedure_id', COALESCE(SUM(n) FILTER (WHERE procedure_id IS NULL OR n > 1), 0)
  FROM (SELECT procedure_id, COUNT(*) AS n FROM procedures GROUP BY 1)
UNION ALL
SELECT 'procedures', 'length', 'cpt_code', COUNT(*) FILTER (WHERE length(cpt_code) > 10) FROM procedures
UNION ALL
SELECT 'procedures', 'length', 'cpt_description', COUNT(*) FILTER (WHERE length(cpt_description) > 200) FROM procedures
UNION ALL
SELECT 'patients', 'primary_key', 'patient_id', COALESCE(SUM(n) FILTER (WHERE patient_id IS NULL OR n > 1), 0)
  FROM (SELECT patient_id, COUNT(*) AS n FROM patients GROUP BY 1)
UNION ALL
SELECT 'patients', 'unique', 'mrn', COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT mrn, COUNT(*) AS n FROM patients WHERE mrn IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'patients', 'length', 'first_name', COUNT(*) FILTER (WHERE length(first_name) > 100) FROM patients
UNION ALL
SELECT 'patients', 'length', 'last_name', COUNT(*) FILTER (WHERE length(last_name) > 100) FROM patients
UNION ALL
SELECT 'patients', 'length', 'gender', COUNT(*) FILTER (WHERE length(gender) > 1) FROM patients
UNION ALL
SELECT 'patients', 'length', 'mrn', COUNT(*) FILTER (WHERE length(mrn) > 20) FROM patients
UNION ALL
SELECT 'encounters', 'primary_key', 'encounter_id', COALESCE(SUM(n) FILTER (WHERE encounter_id IS NULL OR n > 1), 0)
  FROM (SELECT encounter_id, COUNT(*) AS n FROM encounters GROUP BY 1)
UNION ALL
SELECT 'encounters', 'length', 'encounter_type', COUNT(*) FILTER (WHERE length(encounter_type) > 50) FROM encounters
UNION ALL
SELECT 'encounters', 'foreign_key', 'patient_id', COUNT(*) FROM encounters
  WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION ALL
SELECT 'encounters', 'foreign_key', 'provider_id', COUNT(*) FROM encounters
  WHERE provider_id IS NOT NULL AND provider_id NOT IN (SELECT provider_id FROM providers WHERE provider_id IS NOT NULL)
UNION ALL
SELECT 'encounters', 'foreign_key', 'department_id', COUNT(*) FROM encounters
  WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL)
UNION ALL
SELECT 'encounter_diagnoses', 'primary_key', 'encounter_diagnosis_id', COALESCE(SUM(n) FILTER (WHERE encounter_diagnosis_id IS NULL OR n > 1), 0)
  FROM (SELECT encounter_diagnosis_id, COUNT(*) AS n FROM encounter_diagnoses GROUP BY 1)
UNION ALL
SELECT 'encounter_diagnoses', 'foreign_key', 'encounter_id', COUNT(*) FROM encounter_diagnoses
  WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)
UNION ALL
SELECT 'encounter_diagnoses', 'foreign_key', 'diagnosis_id', COUNT(*) FROM encounter_diagnoses
  WHERE diagnosis_id IS NOT NULL AND diagnosis_id NOT IN (SELECT diagnosis_id FROM diagnoses WHERE diagnosis_id IS NOT NULL)
UNION ALL
SELECT 'encounter_procedures', 'primary_key', 'encounter_procedure_id', COALESCE(SUM(n) FILTER (WHERE encounter_procedure_id IS NULL OR n > 1), 0)
  FROM (SELECT encounter_procedure_id, COUNT(*) AS n FROM encounter_procedures GROUP BY 1)
UNION ALL
SELECT 'encounter_procedures', 'foreign_key', 'encounter_id', COUNT(*) FROM encounter_procedures
  WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)
UNION ALL
SELECT 'encounter_procedures', 'foreign_key', 'procedure_id', COUNT(*) FROM encounter_procedures
  WHERE procedure_id IS NOT NULL AND procedure_id NOT IN (SELECT procedure_id FROM procedures WHERE procedure_id IS NOT NULL)
UNION ALL
SELECT 'billing', 'primary_key', 'billing_id', COALESCE(SUM(n) FILTER (WHERE billing_id IS NULL OR n > 1), 0)
  FROM (SELECT billing_id, COUNT(*) AS n FROM billing GROUP BY 1)
UNION ALL
SELECT 'billing', 'length', 'claim_status', COUNT(*) FILTER (WHERE length(claim_status) > 50) FROM billing
UNION ALL
SELECT 'billing', 'foreign_key', 'encounter_id', COUNT(*) FROM billing
  WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)
) AS v(table_name, check_name, column_name, violations)
