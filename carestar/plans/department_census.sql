WITH stays AS (
    SELECT COALESCE(d.department_id, -1) AS department_id,
           CAST(e.encounter_date AS DATE) AS first_day, CAST(e.discharge_date AS DATE) AS end_day
    FROM encounters e
    LEFT JOIN (SELECT DISTINCT department_id FROM departments) d USING (department_id)
    WHERE e.encounter_type = 'Inpatient' AND e.encounter_date IS NOT NULL
), days AS (
    SELECT CAST(UNNEST(generate_series(MIN(first_day), MAX(first_day), INTERVAL 1 DAY)) AS DATE) AS census_date
    FROM stays
), wards AS (
    SELECT department_id, MAX(capacity) AS capacity FROM departments
    WHERE department_id IS NOT NULL GROUP BY department_id
    UNION ALL SELECT -1, NULL
)
SELECT census_date, w.department_id, COUNT(s.first_day) AS inpatients, ANY_VALUE(w.capacity) AS capacity
FROM days CROSS JOIN wards w
LEFT JOIN stays s ON s.department_id = w.department_id AND s.first_day <= census_date
    AND (s.end_day IS NULL OR s.end_day > census_date)
GROUP BY census_date, w.department_id
