-- Billing plus the first received version of each claim it does not hold yet.
WITH first_seen AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY billing_id ORDER BY received_at ASC) AS rn
        FROM claim_updates WHERE billing_id NOT IN (SELECT billing_id FROM billing)) WHERE rn = 1
)
SELECT billing_id, encounter_id, claim_amount, allowed_amount, claim_date, claim_status FROM billing
UNION ALL
SELECT billing_id, encounter_id, claim_amount, allowed_amount, claim_date, claim_status FROM first_seen
