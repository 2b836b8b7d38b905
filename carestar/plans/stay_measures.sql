-- Hours of stay rounded half away from zero to 2 places (in integer
-- hundredths, so no binary rounding), completed years of age at admission (a
-- year completes on the birthday, 29 February on 1 March; a birth date after the
-- admission counts whole years towards zero), and the exact inpatient flag.
WITH j AS (
    SELECT e.encounter_id, e.encounter_type, e.encounter_date, p.date_of_birth,
           CAST(epoch_us(e.discharge_date) - epoch_us(e.encounter_date) AS HUGEINT) AS us,
           CAST(e.encounter_date AS DATE) AS d
    FROM encounters e
    LEFT JOIN patients p ON p.patient_id = e.patient_id
)
SELECT encounter_id,
       CAST(CAST(CASE WHEN us >= 0 THEN (us * 100 + 1800000000) // 3600000000
                      ELSE -((-us * 100 + 1800000000) // 3600000000) END AS DECIMAL(18, 0))
            * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(10, 2)) AS length_of_stay_hours,
       CAST(CASE WHEN date_of_birth <= d THEN
                 year(d) - year(date_of_birth)
                 - CASE WHEN month(d) < month(date_of_birth)
                          OR (month(d) = month(date_of_birth) AND day(d) < day(date_of_birth))
                        THEN 1 ELSE 0 END
            ELSE -(year(date_of_birth) - year(d)
                   - CASE WHEN month(date_of_birth) < month(d)
                            OR (month(date_of_birth) = month(d) AND day(date_of_birth) < day(d))
                          THEN 1 ELSE 0 END) END AS SMALLINT) AS age_at_encounter,
       encounter_type = 'Inpatient' AS is_inpatient
FROM j
