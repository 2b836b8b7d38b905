-- Every month's claims in full: each claim in its latest version received by then.
WITH as_ofs AS (
  SELECT unnest(generate_series(date_trunc('month', min(received_at)), date_trunc('month', max(received_at)),
                                INTERVAL 1 MONTH))::DATE AS as_of
  FROM claim_updates),
months AS (SELECT DISTINCT date_trunc('month', encounter_date)::DATE AS month FROM encounters
           WHERE encounter_date IS NOT NULL),
latest AS (
  SELECT as_of, billing_id, arg_max(struct_pack(e := encounter_id, s := claim_status, a := allowed_amount), received_at) AS v
  FROM as_ofs JOIN claim_updates ON received_at < as_of + INTERVAL 1 MONTH
  GROUP BY as_of, billing_id),
claims AS (
  SELECT as_of, CASE WHEN v IS NULL THEN encounter_id ELSE v.e END AS encounter_id,
         CASE WHEN v IS NULL THEN claim_status ELSE v.s END AS status,
         CASE WHEN v IS NULL THEN allowed_amount ELSE v.a END AS allowed
  FROM as_ofs CROSS JOIN billing LEFT JOIN latest USING (as_of, billing_id)
  UNION ALL
  SELECT as_of, v.e, v.s, v.a FROM latest WHERE billing_id NOT IN (SELECT billing_id FROM billing WHERE billing_id IS NOT NULL)
  UNION ALL
  SELECT NULL, encounter_id, claim_status, allowed_amount FROM billing),
totals AS (
  SELECT as_of, date_trunc('month', encounter_date)::DATE AS month, sum(allowed) AS total, count(*) AS n
  FROM claims JOIN encounters USING (encounter_id)
  WHERE status IS NOT NULL AND status <> 'Denied' GROUP BY ALL),
filled AS (
  SELECT g.as_of, g.month, coalesce(total, 0)::DECIMAL(38, 2) AS total_allowed, coalesce(n, 0) AS claim_count
  FROM (SELECT as_of, month FROM (SELECT as_of FROM as_ofs UNION ALL SELECT NULL) CROSS JOIN months) g
  LEFT JOIN totals t ON t.as_of IS NOT DISTINCT FROM g.as_of AND t.month = g.month)
SELECT * FROM (
  SELECT as_of, month, total_allowed, claim_count,
         total_allowed - lag(total_allowed) OVER (PARTITION BY month ORDER BY as_of NULLS FIRST) AS change
  FROM filled)
WHERE as_of IS NOT NULL ORDER BY as_of, month
