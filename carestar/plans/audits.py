"""Warehouse audits: data-quality checks over whole tables.

Each audit returns (check_name, actual, expected, passed) rows, where passed is
null-safe equality, so a NULL result never passes against a number. Every check
is a one-row aggregate; the rows are unioned, so one failing check never hides
or stops another. Recounts from the sources are aggregated per encounter before
they are compared, never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.checks import check, check_values, scalar, union_all
from carestar.functions.columns import ENCOUNTER_TYPES, UNKNOWN_KEY, date_key, is_payable
from carestar.operators.joins import broadcast_if_small
from carestar.plans.dimensions import UNKNOWN_DATE
from carestar.sources.schemas import WAREHOUSE_ORDER

FACT_KEYS = ["admit_date_key", "discharge_date_key", "patient_key", "provider_key",
             "specialty_key", "department_key", "encounter_type_key"]
DIMENSIONS = ["dim_date", "dim_patient", "dim_specialty", "dim_department", "dim_provider",
              "dim_encounter_type", "dim_diagnosis", "dim_procedure"]
DIM_KEY = {"dim_date": "date_key", "dim_patient": "patient_key",
           "dim_specialty": "specialty_key", "dim_department": "department_key",
           "dim_provider": "provider_key", "dim_encounter_type": "encounter_type_key",
           "dim_diagnosis": "diagnosis_key", "dim_procedure": "procedure_key"}


def _count(df: DataFrame) -> DataFrame:
    return scalar(df, F.count(F.lit(1)))


def audit_grain(wh: dict) -> DataFrame:
    """The fact and both bridges are unique on their keys, and every fact row
    counts exactly one encounter."""
    fact = wh["fact_encounters"]
    dxb = wh["bridge_encounter_diagnoses"]
    pxb = wh["bridge_encounter_procedures"]
    zero = F.lit(0)
    return union_all([
        check(fact, "fact_encounter_id_unique",
              F.count(F.lit(1)) - F.count_distinct("encounter_id"), zero),
        check(fact, "fact_encounter_sk_unique",
              F.count(F.lit(1)) - F.count_distinct("encounter_sk"), zero),
        check(dxb, "bridge_dx_pair_unique",
              F.count(F.lit(1)) - F.count_distinct("encounter_sk", "diagnosis_key"), zero),
        check(pxb, "bridge_px_id_unique",
              F.count(F.lit(1)) - F.count_distinct("encounter_procedure_id"), zero),
        check(fact, "fact_encounter_count_one",
              F.count_if(F.col("encounter_count").isNull() | (F.col("encounter_count") != 1)),
              zero),
    ])


def audit_row_counts(src: dict, wh: dict) -> DataFrame:
    """The fact and six dimensions match their source row counts, unknown
    members left out."""
    pairs = [("rows_fact_encounters", wh["fact_encounters"], None, src["encounters"]),
             ("rows_dim_patient", wh["dim_patient"], "patient_key", src["patients"]),
             ("rows_dim_specialty", wh["dim_specialty"], "specialty_key", src["specialties"]),
             ("rows_dim_department", wh["dim_department"], "department_key",
              src["departments"]),
             ("rows_dim_provider", wh["dim_provider"], "provider_key", src["providers"]),
             ("rows_dim_diagnosis", wh["dim_diagnosis"], "diagnosis_key", src["diagnoses"]),
             ("rows_dim_procedure", wh["dim_procedure"], "procedure_key", src["procedures"])]
    out = []
    for name, w, key, s in pairs:
        real = w if key is None else w.where(F.col(key) != UNKNOWN_KEY)
        out.append(check_values(name, _count(real), _count(s)))
    return union_all(out)


def audit_type_coverage(encounters: DataFrame) -> DataFrame:
    """Every encounter type in the data is a curated type (exact match)."""
    types = encounters.select("encounter_type").distinct()
    missing = types.where(~F.col("encounter_type").isin(*ENCOUNTER_TYPES)
                          | F.col("encounter_type").isNull())
    return check(missing, "encounter_types_missing", F.count(F.lit(1)), F.lit(0))


def audit_unknown_keys(wh: dict) -> DataFrame:
    """Fact rows with a NULL key, and fact or bridge rows pointing at -1."""
    fact = wh["fact_encounters"]
    any_null = F.lit(False)
    any_unknown = F.lit(False)
    for k in FACT_KEYS:
        any_null = any_null | F.col(k).isNull()
        any_unknown = any_unknown | (F.col(k) == UNKNOWN_KEY)
    dxb = wh["bridge_encounter_diagnoses"].select(
        (F.col("diagnosis_key") == UNKNOWN_KEY).alias("bad"))
    pxb = wh["bridge_encounter_procedures"].select(
        ((F.col("procedure_key") == UNKNOWN_KEY)
         | (F.col("procedure_date_key") == UNKNOWN_KEY)).alias("bad"))
    bridges = dxb.unionByName(pxb)
    return union_all([
        check(fact, "fact_null_keys", F.count_if(any_null), F.lit(0)),
        check(fact, "fact_unknown_keys", F.count_if(F.coalesce(any_unknown, F.lit(False))),
              F.lit(0)),
        check(bridges, "bridge_unknown_keys", F.count_if("bad"), F.lit(0)),
    ])


def audit_orphans(src: dict, wh: dict) -> DataFrame:
    """Rows the load lost or invented."""
    fact = wh["fact_encounters"]
    enc_ids = src["encounters"].select("encounter_id")
    fact_ids = fact.select("encounter_id")
    dxb = (wh["bridge_encounter_diagnoses"]
           .join(fact.select("encounter_sk", "encounter_id"), "encounter_sk")
           .join(broadcast_if_small(wh["dim_diagnosis"].select("diagnosis_key", "diagnosis_id")),
                 "diagnosis_key")
           .select("encounter_id", "diagnosis_id"))
    ed = src["encounter_diagnoses"].select("encounter_id", "diagnosis_id")
    # NULL ids never match a bridge row, so they count as missing.
    ed_missing = ed.join(dxb.distinct(), ["encounter_id", "diagnosis_id"], "left_anti")
    px_missing = (src["encounter_procedures"].select("encounter_procedure_id")
                  .join(wh["bridge_encounter_procedures"].select("encounter_procedure_id"),
                        "encounter_procedure_id", "left_anti"))
    sks = fact.select("encounter_sk")
    bridge_sk = (wh["bridge_encounter_diagnoses"].select("encounter_sk")
                 .unionByName(wh["bridge_encounter_procedures"].select("encounter_sk")))
    lone = bridge_sk.join(sks, "encounter_sk", "left_anti")
    zero = F.lit(0)
    return union_all([
        check(enc_ids.join(fact_ids, "encounter_id", "left_anti"), "fact_missing_encounters",
              F.count(F.lit(1)), zero),
        check(fact_ids.join(enc_ids, "encounter_id", "left_anti"), "fact_extra_rows",
              F.count(F.lit(1)), zero),
        check(ed_missing, "dx_rows_missing_from_bridge", F.count(F.lit(1)), zero),
        check(px_missing, "px_rows_missing_from_bridge", F.count(F.lit(1)), zero),
        check(lone, "bridge_rows_without_fact", F.count(F.lit(1)), zero),
    ])


def audit_unknown_members(wh: dict) -> DataFrame:
    """Exactly one -1 row per dimension; the unknown date is 1900-01-01."""
    out = [check(wh[d], f"unknown_rows_{d}", F.count_if(F.col(DIM_KEY[d]) == UNKNOWN_KEY),
                 F.lit(1)) for d in DIMENSIONS]
    out.append(check(wh["dim_date"], "unknown_date_value",
                     F.count_if((F.col("date_key") == UNKNOWN_KEY)
                                & (F.col("calendar_date") == F.lit(UNKNOWN_DATE))), F.lit(1)))
    return union_all(out)


def _recount(children: DataFrame, name: str) -> DataFrame:
    return children.groupBy("encounter_id").agg(F.count(F.lit(1)).alias(name))


def audit_child_counts(src: dict, wh: dict) -> DataFrame:
    """Stored diagnosis and procedure counts against the junction tables."""
    fact = wh["fact_encounters"]
    enc_ids = src["encounters"].select("encounter_id")
    ed = src["encounter_diagnoses"].join(enc_ids, "encounter_id", "left_semi")
    ep = src["encounter_procedures"].join(enc_ids, "encounter_id", "left_semi")
    per = (fact.select("encounter_id", "diagnosis_count", "procedure_count")
           .join(_recount(ed, "dx"), "encounter_id", "left")
           .join(_recount(ep, "px"), "encounter_id", "left"))
    dx_bad = ~F.col("diagnosis_count").eqNullSafe(F.coalesce("dx", F.lit(0)))
    px_bad = ~F.col("procedure_count").eqNullSafe(F.coalesce("px", F.lit(0)))
    return union_all([
        check_values("diagnosis_count_total", scalar(fact, F.sum("diagnosis_count")), _count(ed)),
        check_values("procedure_count_total", scalar(fact, F.sum("procedure_count")), _count(ep)),
        check(per, "diagnosis_count_mismatches", F.count_if(dx_bad), F.lit(0)),
        check(per, "procedure_count_mismatches", F.count_if(px_bad), F.lit(0)),
    ])


def audit_money(src: dict, wh: dict) -> DataFrame:
    """Claim count and money totals against billing, with a Denied control."""
    fact = wh["fact_encounters"]
    on_enc = src["billing"].join(src["encounters"].select("encounter_id"), "encounter_id",
                                 "left_semi")
    payable = on_enc.where(is_payable("claim_status"))
    per_enc = payable.groupBy("encounter_id").agg(F.sum("allowed_amount").alias("allowed"))
    per = (fact.select("encounter_id", "total_allowed_amount")
           .join(per_enc, "encounter_id", "left"))
    allowed_bad = ~F.col("total_allowed_amount").eqNullSafe(
        F.coalesce("allowed", F.lit(0)).cast("decimal(14,2)"))
    with_status = on_enc.where(F.col("claim_status").isNotNull())
    control = (with_status.select(F.col("claim_amount").cast("decimal(38,2)").alias("v"))
               .unionByName(fact.select((-F.col("total_claim_amount")).cast("decimal(38,2)")
                                        .alias("v"))))
    denied = on_enc.where(F.col("claim_status") == "Denied")
    return union_all([
        check_values("claim_count_total", scalar(fact, F.sum("claim_count")), _count(payable)),
        check_values("claim_amount_total", scalar(fact, F.sum("total_claim_amount")),
                     scalar(payable, F.coalesce(F.sum("claim_amount"), F.lit(0)))),
        check_values("allowed_amount_total", scalar(fact, F.sum("total_allowed_amount")),
                     scalar(payable, F.coalesce(F.sum("allowed_amount"), F.lit(0)))),
        check(per, "allowed_mismatches", F.count_if(allowed_bad), F.lit(0)),
        check_values("denied_control", scalar(control, F.coalesce(F.sum("v"), F.lit(0))),
                     scalar(denied, F.coalesce(F.sum("claim_amount"), F.lit(0)))),
    ])


def audit_bridges(src: dict, wh: dict) -> DataFrame:
    """Bridge rows against the fact's stored counts and the junction tables,
    and is_primary against the sequence."""
    fact = wh["fact_encounters"]
    dxb = wh["bridge_encounter_diagnoses"]
    pxb = wh["bridge_encounter_procedures"]
    primary_bad = ~F.col("is_primary").eqNullSafe(F.col("diagnosis_sequence") == 1)
    return union_all([
        check_values("bridge_dx_vs_fact", _count(dxb), scalar(fact, F.sum("diagnosis_count"))),
        check_values("bridge_px_vs_fact", _count(pxb), scalar(fact, F.sum("procedure_count"))),
        check_values("bridge_dx_vs_source", _count(dxb), _count(src["encounter_diagnoses"])),
        check_values("bridge_px_vs_source", _count(pxb), _count(src["encounter_procedures"])),
        check(dxb, "is_primary_consistent", F.count_if(primary_bad), F.lit(0)),
    ])


def audit_calendar(src: dict, wh: dict) -> DataFrame:
    """No gaps or duplicates, yyyyMMdd keys, admissions inside the range and
    every used date key present."""
    real = wh["dim_date"].where(F.col("date_key") != UNKNOWN_KEY)
    # Two scalars, read once and pushed into the encounter scan as literals.
    lo_hi = real.agg(F.min("calendar_date").alias("lo"), F.max("calendar_date").alias("hi")).collect()[0]
    lo, hi = lo_hi["lo"], lo_hi["hi"]
    outside = src["encounters"].where((F.to_date("encounter_date") < F.lit(lo))
                                      | (F.to_date("encounter_date") > F.lit(hi)))
    fact = wh["fact_encounters"]
    used = (fact.select(F.col("admit_date_key").alias("k"))
            .unionByName(fact.select(F.col("discharge_date_key").alias("k")))
            .unionByName(wh["bridge_encounter_procedures"]
                         .select(F.col("procedure_date_key").alias("k")))
            .distinct())
    keys = broadcast_if_small(wh["dim_date"].select(F.col("date_key").alias("k")))
    missing = used.where(F.col("k") != UNKNOWN_KEY).join(keys, "k", "left_anti")
    zero = F.lit(0)
    return union_all([
        check(real, "calendar_gaps",
              F.datediff(F.max("calendar_date"), F.min("calendar_date")) + 1 - F.count(F.lit(1)),
              zero),
        check(real, "calendar_duplicates",
              F.count(F.lit(1)) - F.count_distinct("calendar_date"), zero),
        check(real, "date_key_format",
              F.count_if(~F.col("date_key").eqNullSafe(date_key("calendar_date"))), zero),
        check(outside, "admissions_outside_calendar", F.count(F.lit(1)), zero),
        check(missing, "missing_date_keys", F.count(F.lit(1)), zero),
    ])


def _following_starts(encounters: DataFrame, probes: DataFrame) -> DataFrame:
    """probes with `next`: the patient's first start after `t`, and how many encounters have it.

    Start times are listed once per patient and hour. The hour of `t` is searched
    in its list; for later hours, one row per patient and hour is enough.
    """
    hour = lambda column: F.date_trunc("hour", column).alias("hour")
    times = (encounters.where("patient_id IS NOT NULL AND encounter_date IS NOT NULL")
             .groupBy("patient_id", F.col("encounter_date").alias("start"))
             .agg(F.count(F.lit(1)).alias("n"))
             .groupBy("patient_id", hour("start"))
             .agg(F.sort_array(F.collect_list(F.struct("start", "n"))).alias("times")))
    latest_first = (Window.partitionBy("patient_id").orderBy(F.desc("hour"))
                    .rowsBetween(Window.unboundedPreceding, -1))
    later = (times.select("patient_id", "hour", F.col("times")[0].alias("first"))
             .unionByName(probes.select("patient_id", hour("t")).distinct(), allowMissingColumns=True)
             .groupBy("patient_id", "hour").agg(F.max("first").alias("first"))
             .withColumn("later", F.last("first", ignorenulls=True).over(latest_first)).drop("first"))
    same_hour = F.get(F.filter("times", lambda x: x["start"] > F.col("t")), F.lit(0))
    return (probes.withColumn("hour", hour("t"))
            .join(times, ["patient_id", "hour"], "left").join(later, ["patient_id", "hour"], "left")
            .withColumn("next", F.coalesce(same_hour, "later")).drop("hour", "times", "later"))


def audit_readmission_flag(src: dict, wh: dict, days: int = 30) -> DataFrame:
    """Both stored readmission measures against a recomputation from the
    source encounters, plus a check that some readmission exists.

    The recomputation shares no code with the load: it looks start times up by
    hour, and looks once more where an encounter that starts after its own
    discharge finds only itself.
    """
    enc = src["encounters"].select("encounter_id", "patient_id", "encounter_type",
                                   "encounter_date", "discharge_date")
    found = _following_starts(enc, enc.withColumn("t", F.col("discharge_date")))
    itself = F.coalesce((F.col("next.start") == F.col("encounter_date")) & (F.col("next.n") == 1),
                        F.lit(False))
    again = found.where(itself).drop("next").withColumn("t", F.col("encounter_date"))
    fresh = (found.where(~itself).unionByName(_following_starts(enc, again))
             .withColumn("next", F.col("next.start"))
             .select("encounter_id",
                     F.coalesce((F.col("encounter_type") == "Inpatient")
                                & (F.col("next") <= F.col("discharge_date")
                                   + F.make_dt_interval(F.lit(days))), F.lit(False)).alias("flag"),
                     F.expr("CAST((unix_micros(CAST(next AS TIMESTAMP))"
                            " - unix_micros(CAST(discharge_date AS TIMESTAMP)))"
                            " DIV 86400000000 AS INT)").alias("days")))
    per = (wh["fact_encounters"].select("encounter_id", "is_readmit_30d",
                                        "days_to_next_encounter")
           .join(fresh, "encounter_id", "left"))
    return union_all([
        check(per, "readmit_flag_mismatches",
              F.count_if(~F.col("is_readmit_30d").eqNullSafe(F.col("flag"))), F.lit(0)),
        check(per, "days_to_next_mismatches",
              F.count_if(~F.col("days_to_next_encounter").eqNullSafe(F.col("days"))), F.lit(0)),
        check(wh["fact_encounters"], "readmissions_exist",
              F.max(F.when(F.col("is_readmit_30d"), 1).otherwise(0)), F.lit(1)),
    ])


def _distinct_minus(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct left rows absent from right; NULL equals NULL (EXCEPT semantics)."""
    return left.subtract(right)


def audit_parity(left: DataFrame, right: DataFrame, prefix: str,
                 key_columns: list | None = None) -> DataFrame:
    """Two answers to one question agree. Both set differences (distinct
    rows, NULL equal to NULL), row counts and a non-empty check; with
    ``key_columns``, the two differences again on those columns alone."""
    cols = left.columns
    right = right.select(*cols)
    out = [
        check(_distinct_minus(left, right), f"{prefix}_left_minus_right",
              F.count(F.lit(1)), F.lit(0)),
        check(_distinct_minus(right, left), f"{prefix}_right_minus_left",
              F.count(F.lit(1)), F.lit(0)),
        check_values(f"{prefix}_row_count", _count(left), _count(right)),
        check(left, f"{prefix}_non_empty", F.least(F.count(F.lit(1)), F.lit(1)), F.lit(1)),
    ]
    if key_columns:
        lk, rk = left.select(*key_columns), right.select(*key_columns)
        out += [check(_distinct_minus(lk, rk), f"{prefix}_keys_left_minus_right",
                      F.count(F.lit(1)), F.lit(0)),
                check(_distinct_minus(rk, lk), f"{prefix}_keys_right_minus_left",
                      F.count(F.lit(1)), F.lit(0))]
    return union_all(out)


def audit_topk_parity(left_full: DataFrame, right_full: DataFrame, rank, metric: str,
                      k: int = 20, prefix: str = "q2") -> DataFrame:
    """Tie-aware comparison of two top-k answers.

    ``left_full`` and ``right_full`` are the full populations (every group);
    ``rank(df, k)`` returns a ranked top k. The cut is the k-th highest metric,
    or the lowest when there are fewer than k groups.
    """
    cols = left_full.columns
    right_full = right_full.select(*cols)
    left_top = rank(left_full, k)
    right_top = rank(right_full, k)

    def cut(top):
        return scalar(top, F.min(metric))

    lcut, rcut = cut(left_top), cut(right_top)
    # Count vectors: the k metric values in descending order, compared by position.
    lv = left_top.select(F.sort_array(F.collect_list(metric), asc=False).alias("v"))
    rv = right_top.select(F.sort_array(F.collect_list(metric), asc=False).alias("v"))
    vecs = (lv.select(F.lit(0).alias("side"), "v")
            .unionByName(rv.select(F.lit(1).alias("side"), "v"))
            .agg(F.max(F.when(F.col("side") == 0, F.col("v"))).alias("a"),
                 F.max(F.when(F.col("side") == 1, F.col("v"))).alias("b")))
    # The vectors hold at most k values each, so this stays a tiny expression.
    mismatch = F.expr(
        "size(filter(sequence(0, greatest(size(a), size(b), 1) - 1), "
        "i -> not (get(a, i) <=> get(b, i))))")
    lcut_v = lcut.collect()[0][0]
    rcut_v = rcut.collect()[0][0]
    above = left_top.where(F.col(metric) > F.lit(lcut_v)) if lcut_v is not None else left_top
    ties_left = left_full.where(F.col(metric) == F.lit(lcut_v)) if lcut_v is not None \
        else left_full.limit(0)
    ties_right = right_full.where(F.col(metric) == F.lit(rcut_v)) if rcut_v is not None \
        else right_full.limit(0)
    return union_all([
        check(_distinct_minus(left_full, right_full), f"{prefix}_full_left_minus_right",
              F.count(F.lit(1)), F.lit(0)),
        check(_distinct_minus(right_full, left_full), f"{prefix}_full_right_minus_left",
              F.count(F.lit(1)), F.lit(0)),
        check_values(f"{prefix}_cut_value", lcut, rcut),
        check(vecs.select(mismatch.alias("m")), f"{prefix}_count_vector_mismatch",
              F.sum("m"), F.lit(0)),
        check(_distinct_minus(above, right_top), f"{prefix}_above_cut_left_minus_right",
              F.count(F.lit(1)), F.lit(0)),
        check(_distinct_minus(left_top, right_full), f"{prefix}_shown_not_in_full",
              F.count(F.lit(1)), F.lit(0)),
        check_values(f"{prefix}_tie_size", _count(ties_left), _count(ties_right)),
    ])


def changed_rows(before: DataFrame, after: DataFrame, key: str, ignore=("load_ts",)) -> DataFrame:
    """Rows, matched on ``key``, that differ in any column but ``ignore``
    (NULL equals NULL); a row on one side only counts as changed."""
    cols = [c for c in before.columns if c not in ignore and c != key]
    b = before.select(key, *[F.col(c).alias(f"b_{c}") for c in cols], F.lit(True).alias("_b"))
    a = after.select(key, *[F.col(c).alias(f"a_{c}") for c in cols], F.lit(True).alias("_a"))
    j = b.join(a, key, "full")
    same = F.col("_b").isNotNull() & F.col("_a").isNotNull()
    for c in cols:
        same = same & F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    return j.where(~same)


def audit_idempotency(spark, src: dict, store) -> DataFrame:
    """A second load over the first load's output is published and changes nothing
    but load_ts.

    The snapshot is the set of published version folders, which are immutable, so
    it cannot see the second load's data.
    """
    from carestar.plans.load import load_warehouse

    if not store.has_complete_warehouse():
        load_warehouse(spark, src, store)
    before, first = store.tables(), store.published()
    load_warehouse(spark, src, store)
    after, second = store.tables(), store.published()
    if second["fact_encounters"]["load_id"] == first["fact_encounters"]["load_id"]:
        # The second load was rejected: it published nothing, so it has no rows to show.
        after = {t: df.limit(0) for t, df in after.items()}
    out = [check_values(f"reload_rows_{t}", _count(after[t]), _count(before[t]))
           for t in WAREHOUSE_ORDER]
    fa, fb = after["fact_encounters"], before["fact_encounters"]
    out.append(check_values("reload_total_allowed", scalar(fa, F.sum("total_allowed_amount")),
                            scalar(fb, F.sum("total_allowed_amount"))))
    out.append(check_values("reload_claim_count", scalar(fa, F.sum("claim_count")),
                            scalar(fb, F.sum("claim_count"))))
    out.append(check(changed_rows(fb, fa, "encounter_id"), "reload_changed_fact_rows",
                     F.count(F.lit(1)), F.lit(0)))
    return union_all(out)


def table_digest(df: DataFrame, ignore=("load_ts",)) -> DataFrame:
    """One number for all rows of a table, whatever their order: the sum of their hashes.

    Digests of parts of a table add up to that of the whole.
    """
    row = F.xxhash64(*[c for c in sorted(df.columns) if c not in ignore])
    return scalar(df, F.coalesce(F.sum(row.cast("decimal(20,0)")), F.lit(0)))


def audit_reload_digests(spark, src: dict, store) -> DataFrame:
    """A second load leaves every value of every table as it was, load_ts aside."""
    from carestar.plans.load import build_warehouse

    before = store.tables()
    build_warehouse(spark, src, store)
    after = store.tables()
    return union_all([check_values(f"reload_digest_{t}", table_digest(after[t]), table_digest(before[t]))
                      for t in WAREHOUSE_ORDER])


def warehouse_audits(spark, src: dict, wh: dict, store=None) -> DataFrame:
    """Every warehouse audit in one report; audit_idempotency needs ``store``."""
    parts = [audit_grain(wh), audit_row_counts(src, wh), audit_type_coverage(src["encounters"]),
             audit_unknown_keys(wh), audit_orphans(src, wh), audit_unknown_members(wh),
             audit_child_counts(src, wh), audit_money(src, wh), audit_bridges(src, wh),
             audit_calendar(src, wh), audit_readmission_flag(src, wh)]
    if store is not None:
        parts.append(audit_idempotency(spark, src, store))
    return union_all(parts)


def report_parity(src: dict, wh: dict, k: int = 20, store=None, pairs: bool = True) -> DataFrame:
    """The four questions from both models, compared check by check; the costly one
    about pairs only if asked for.

    With ``store``, the eight report results are first written to it as report
    tables and the comparisons read them back.
    """
    from carestar.plans import reports as R

    e, p, s = src["encounters"], src["providers"], src["specialties"]
    reports = {
        "report_monthly_encounters": R.monthly_encounters(e, p, s),
        "report_star_monthly_encounters": R.star_monthly_encounters(wh),
        "report_top_dx_px_pairs": R.top_dx_px_pairs(
            src["encounter_diagnoses"], src["diagnoses"], src["encounter_procedures"],
            src["procedures"], k),
        "report_star_top_dx_px_pairs": R.star_top_dx_px_pairs(wh, k),
        "report_readmission_rate": R.readmission_rate(e, p, s),
        "report_star_readmission_rate": R.star_readmission_rate(wh),
        "report_revenue_by_specialty": R.revenue_by_specialty(src["billing"], e, p, s),
        "report_star_revenue_by_specialty": R.star_revenue_by_specialty(wh),
    }
    if store is not None:
        reports = store.publish_many(reports, "reports")
    q1 = audit_parity(reports["report_monthly_encounters"],
                      reports["report_star_monthly_encounters"], "q1")
    q2 = [audit_topk_parity(
        R.dx_px_pair_counts(src["encounter_diagnoses"], src["diagnoses"],
                            src["encounter_procedures"], src["procedures"]),
        R.star_pair_counts(wh), R.rank_pairs, "encounter_count", k, "q2")] if pairs else []
    q3 = audit_parity(reports["report_readmission_rate"],
                      reports["report_star_readmission_rate"], "q3")
    q4 = audit_parity(reports["report_revenue_by_specialty"],
                      reports["report_star_revenue_by_specialty"], "q4",
                      ["month", "specialty_name"])
    return union_all([q1, *q2, q3, q4])
