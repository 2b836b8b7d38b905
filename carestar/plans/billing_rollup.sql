-- Payable claim count and totals per encounter; 0 when there is none.
SELECT e.encounter_id,
       CAST(COALESCE(b.n, 0) AS SMALLINT) AS claim_count,
       CAST(COALESCE(b.c, 0) AS DECIMAL(14, 2)) AS total_claim_amount,
       CAST(COALESCE(b.a, 0) AS DECIMAL(14, 2)) AS total_allowed_amount
FROM encounters e
LEFT JOIN (SELECT encounter_id, COUNT(*) AS n, SUM(claim_amount) AS c, SUM(allowed_amount) AS a
           FROM billing
           WHERE claim_status IS NOT NULL AND claim_status <> 'Denied'
           GROUP BY 1) b ON b.encounter_id = e.encounter_id
