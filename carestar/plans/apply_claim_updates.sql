-- Billing with the latest received version of each claim applied.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY billing_id ORDER BY received_at DESC) AS rn
        FROM claim_updates) WHERE rn = 1
)
SELECT b.billing_id, b.encounter_id, b.claim_amount, b.allowed_amount, b.claim_date, b.claim_status
FROM billing b WHERE b.billing_id NOT IN (SELECT billing_id FROM latest)
UNION ALL
SELECT billing_id, encounter_id, claim_amount, allowed_amount, claim_date, claim_status FROM latest
