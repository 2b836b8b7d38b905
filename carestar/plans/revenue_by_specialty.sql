-- Allowed amount and payable claims per encounter month and specialty name.
SELECT CAST(date_trunc('month', e.encounter_date) AS DATE) AS month,
       s.specialty_name,
       CAST(SUM(b.allowed_amount) AS DECIMAL(38, 2)) AS total_allowed,
       COUNT(*) AS claim_count
FROM billing b
JOIN encounters e ON e.encounter_id = b.encounter_id
JOIN providers p ON p.provider_id = e.provider_id
JOIN specialties s ON s.specialty_id = p.specialty_id
WHERE b.claim_status IS NOT NULL AND b.claim_status <> 'Denied'
GROUP BY 1, 2
ORDER BY total_allowed DESC NULLS FIRST, month, specialty_name
