-- Share of discharged inpatient stays with another encounter of the same patient
-- in (discharge, discharge + 30 days], per specialty of the stay; percentage
-- rounded half up to 2 places, computed in integers.
WITH stays AS (
    SELECT e.encounter_id, e.patient_id, e.discharge_date, s.specialty_name
    FROM encounters e
    JOIN providers p ON p.provider_id = e.provider_id
    JOIN specialties s ON s.specialty_id = p.specialty_id
    WHERE e.encounter_type = 'Inpatient' AND e.discharge_date IS NOT NULL
), flagged AS (
    SELECT st.specialty_name,
           EXISTS (SELECT 1 FROM encounters o
                   WHERE o.patient_id = st.patient_id
                     AND o.encounter_id <> st.encounter_id
                     AND o.encounter_date > st.discharge_date
                     AND o.encounter_date <= st.discharge_date + INTERVAL 30 DAY) AS r
    FROM stays st
), counted AS (
    SELECT specialty_name, COUNT(*) AS n, COUNT(*) FILTER (WHERE r) AS k
    FROM flagged GROUP BY 1
)
SELECT specialty_name,
       CAST(n AS BIGINT) AS index_stays,
       CAST(k AS BIGINT) AS readmissions,
       CAST(CAST((20000 * k + n) // (2 * n) AS DECIMAL(7, 0)) * CAST(0.01 AS DECIMAL(3, 2))
            AS DECIMAL(5, 2)) AS readmission_rate_pct
FROM counted
ORDER BY readmission_rate_pct DESC, specialty_name
