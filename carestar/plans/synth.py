"""Stand-in source tables at any volume, for scale tests of the load
and the reports.

Every random draw is a hash of (seed, row id, draw name), not ``rand(seed)``,
whose stream changes with partitioning; so the same seed gives the same rows at
any partition count and on any cluster. Rows are generated from ``spark.range``
and exploded per encounter, so generation is fully parallel; code books are
picked by index through small broadcast lookups.

The shares, ranges and steps below are the distributions the stand-in tables
must show; the rows themselves are new.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.columns import ntz
from carestar.operators.joins import broadcast_if_small
from carestar.operators.keyed import assign_surrogate_keys
from carestar.sources.schemas import SOURCES
from carestar.sources.store import conform

SEED = 42
# How many times its given rows each code book grows to.
BOOK_FACTOR = 10
CREDENTIALS = ("MD", "DO", "NP", "PA")
# Encounter mix: Outpatient 70%, ER 18%, Inpatient 12%.
TYPE_SHARES = (("Outpatient", 0.70), ("ER", 0.18), ("Inpatient", 0.12))
# Stay length ranges in minutes by type.
DURATION_MINUTES = {"Outpatient": (30, 150), "ER": (120, 720), "Inpatient": (1440, 14400)}
# Claim amount ranges by type (others as Outpatient); allowed share; filing lag in days; status shares.
CLAIM_RANGES = {"Inpatient": (6000, 40000), "ER": (800, 3000), "Outpatient": (150, 600)}
ALLOWED_SHARE = (0.55, 0.90)
FILING_LAG_DAYS = (1, 21)
STATUS_SHARES = (("Paid", 0.80), ("Pending", 0.12), ("Denied", 0.08))
CLAIM_SHARE = 0.88
NO_PROCEDURE_SHARE = 1 / 6
BIRTH_START, BIRTH_SPAN_DAYS = dt.date(1930, 1, 1), 33000
VISIT_START, VISIT_SPAN_DAYS = dt.datetime(2024, 1, 1), 730
HOME_DEPARTMENT_SHARE = 0.90
ENCOUNTERS_PER_PATIENT = 10


def draw(seed: int, row_id, name: str) -> Column:
    """A uniform draw in [0, 1) from (seed, row id, draw name)."""
    h = F.xxhash64(F.lit(seed), row_id if isinstance(row_id, Column) else F.col(row_id),
                   F.lit(name))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def between(u: Column, lo, hi) -> Column:
    return F.lit(lo) + u * F.lit(hi - lo)


def _indexed(df: DataFrame, id_col: str) -> DataFrame:
    """(index 1..n, id) over a table's ids, in id order, without one-task windows."""
    keys = assign_surrogate_keys(None, df, id_col, "idx")
    return keys.select("idx", id_col)


def generate_lookups(code_books: dict, factor: int = BOOK_FACTOR) -> dict:
    """The five code books, each extended to ``factor`` times its rows.

    Returns one DataFrame per book: (book, member_id, code, name, specialty_id,
    department_id, is_generated). Generated ids follow the book's largest id;
    generated codes are a tilde and a number in base 36. Generated providers go
    round the extended specialties and departments, so that each gets equally
    many, give or take one.
    """
    given = {"specialties": ("specialty_id", "specialty_code", "specialty_name"),
             "departments": ("department_id", None, "department_name"),
             "providers": ("provider_id", "credential", "last_name"),
             "diagnoses": ("diagnosis_id", "icd10_code", "icd10_description"),
             "procedures": ("procedure_id", "cpt_code", "cpt_description")}
    out = {}
    for book, (ident, code, name) in given.items():
        rows = code_books[book]
        size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(ident).alias("top")).collect()[0]
        n, top = size["n"], max(size["top"] or 0, 0)
        owners = [F.col(c) if book == "providers" else F.lit(None).cast("bigint")
                  for c in ("specialty_id", "department_id")]
        old = rows.select(F.lit(book).alias("book"), F.col(ident).alias("member_id"),
                          (F.col(code) if code else F.lit(None).cast("string")).alias("code"),
                          F.col(name).alias("name"), owners[0].alias("specialty_id"),
                          owners[1].alias("department_id"), F.lit(False).alias("is_generated"))
        k = F.col("id")
        new = rows.sparkSession.range(n * (factor - 1))
        if book == "providers":
            for parent, key in (("specialties", "specialty_id"), ("departments", "department_id")):
                members = out[parent].select(F.col("member_id").alias(key)).distinct()
                turn = F.pmod(k, F.lit(max(1, members.count()))) + 1
                new = new.withColumn("idx", turn).join(
                    broadcast_if_small(_indexed(members, key)), "idx", "left").drop("idx")
            codes = F.element_at(F.array(*map(F.lit, CREDENTIALS)),
                                 (F.pmod(k, F.lit(len(CREDENTIALS))) + 1).cast("int"))
        else:
            new = new.withColumn("specialty_id", F.lit(None).cast("bigint")) \
                     .withColumn("department_id", F.lit(None).cast("bigint"))
            codes = F.concat(F.lit("~"), F.upper(F.conv(k.cast("string"), 10, 36))) if code \
                else F.lit(None).cast("string")
        new = new.select(F.lit(book).alias("book"), (k + F.lit(top + 1)).alias("member_id"),
                         codes.alias("code"),
                         F.concat(F.lit(f"Generated {book} "), (k + 1).cast("string")).alias("name"),
                         "specialty_id", "department_id", F.lit(True).alias("is_generated"))
        out[book] = old.unionByName(new)
    return out


def generate_patients(spark: SparkSession, n: int, first_id: int, seed: int = SEED) -> DataFrame:
    """``n`` patients with ids from ``first_id``, births within 33,000 days of
    1930-01-01, an even gender split and padded record numbers."""
    pid = F.col("id") + F.lit(first_id)
    df = spark.range(n).select(pid.alias("patient_id"))
    u = draw(seed, "patient_id", "birth")
    out = df.select(
        "patient_id",
        F.concat(F.lit("Given"), F.col("patient_id").cast("string")).alias("first_name"),
        F.concat(F.lit("Family"), F.col("patient_id").cast("string")).alias("last_name"),
        F.date_add(F.lit(BIRTH_START), F.floor(u * BIRTH_SPAN_DAYS).cast("int"))
        .alias("date_of_birth"),
        F.when(F.col("patient_id") % 2 == 0, F.lit("M")).otherwise(F.lit("F")).alias("gender"),
        F.format_string("MRN-%010d", "patient_id").alias("mrn"))
    return conform(out, SOURCES["patients"])


def _pick(u: Column, shares) -> Column:
    expr, acc = None, 0.0
    for label, share in shares:
        acc += share
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(shares[-1][0]))


def generate_encounters(providers: DataFrame, departments: DataFrame, patients: DataFrame,
                        n: int, first_id: int, seed: int = SEED) -> DataFrame:
    """``n`` encounters over 730 days from 2024-01-01 with the type mix and
    duration ranges above; 90% in the provider's own department."""
    spark = patients.sparkSession
    pat = _indexed(patients, "patient_id").withColumnRenamed("idx", "p_idx")
    n_pat = pat.count()
    prov = broadcast_if_small(_indexed(providers, "provider_id").withColumnRenamed("idx", "v_idx")
                              .join(providers.select("provider_id", "department_id"),
                                    "provider_id"))
    n_prov = providers.count()
    dep = broadcast_if_small(_indexed(departments, "department_id")
                             .select(F.col("idx").alias("d_idx"),
                                     F.col("department_id").alias("drawn_department")))
    n_dep = departments.count()
    eid = F.col("id") + F.lit(first_id)
    base = spark.range(n).select(eid.alias("encounter_id"))
    def u(name):
        return draw(seed, "encounter_id", name)

    typ = _pick(u("type"), TYPE_SHARES)
    start = (ntz(VISIT_START)
             + F.make_dt_interval(F.floor(u("day") * VISIT_SPAN_DAYS).cast("int"),
                                  F.lit(0), F.floor(u("minute") * 1440).cast("int")))
    rows = base.select("encounter_id", typ.alias("encounter_type"), start.alias("encounter_date"),
                       (F.floor(u("patient") * n_pat) + 1).cast("bigint").alias("p_idx"),
                       (F.floor(u("provider") * n_prov) + 1).cast("bigint").alias("v_idx"),
                       (F.floor(u("department") * n_dep) + 1).cast("bigint").alias("d_idx"),
                       u("home").alias("home"), u("length").alias("length"))
    minutes = None
    for t, (lo, hi) in DURATION_MINUTES.items():
        val = F.floor(between(F.col("length"), lo, hi)).cast("int")
        minutes = (F.when(F.col("encounter_type") == t, val) if minutes is None
                   else minutes.when(F.col("encounter_type") == t, val))
    j = (rows.join(pat, "p_idx").join(prov, "v_idx").join(dep, "d_idx")
         .select("encounter_id", "patient_id", "provider_id", "encounter_type", "encounter_date",
                 (F.col("encounter_date") + F.make_dt_interval(F.lit(0), F.lit(0), minutes))
                 .alias("discharge_date"),
                 F.when(F.col("home") < HOME_DEPARTMENT_SHARE, F.col("department_id"))
                 .otherwise(F.col("drawn_department")).alias("department_id")))
    return conform(j, SOURCES["encounters"])


def _codes(book: DataFrame, id_col: str) -> tuple:
    """(numbered ids, how many, step) of a code book. The step has no common
    factor with the size, so steps from any code reach all others before they
    return to it."""
    idx = _indexed(book.select(id_col).distinct(), id_col)
    size = max(1, idx.count())
    step = next(s for s in range(size // 3 + 1, 2 * size + 2) if math.gcd(s, size) == 1)
    return broadcast_if_small(idx), size, step


def generate_diagnoses(diagnoses: DataFrame, encounters: DataFrame, seed: int = SEED) -> DataFrame:
    """1 to 4 distinct diagnosis rows per encounter, stepping
    through the code book from a random base (fewer if it has fewer codes)."""
    codes, m, step = _codes(diagnoses, "diagnosis_id")
    def u(name):
        return draw(seed, "encounter_id", name)

    rows = (encounters.select("encounter_id",
                              (F.floor(u("dx_n") * 4) + 1).cast("int").alias("n"),
                              F.floor(u("dx_base") * m).cast("bigint").alias("b"))
            .select("encounter_id", "b", F.explode(F.sequence(F.lit(1), F.least("n", F.lit(m)))).alias("k"))
            .withColumn("idx", F.pmod(F.col("b") + F.lit(step) * (F.col("k") - 1), F.lit(m)) + 1))
    out = rows.join(codes, "idx").select(
        (F.col("encounter_id") * 10 + F.col("k")).alias("encounter_diagnosis_id"),
        "encounter_id", "diagnosis_id", F.col("k").alias("diagnosis_sequence"))
    return conform(out, SOURCES["encounter_diagnoses"])


def generate_procedures(procedures: DataFrame, encounters: DataFrame, seed: int = SEED) -> DataFrame:
    """0 to 3 distinct procedure rows per encounter, stepping
    through the code book, dated on admission; one encounter in six has
    none (filtered before the explode, since sequence(1, 0) is not empty)."""
    codes, m, step = _codes(procedures, "procedure_id")
    def u(name):
        return draw(seed, "encounter_id", name)

    rows = (encounters.where(u("px_any") >= F.lit(NO_PROCEDURE_SHARE))
            .select("encounter_id", F.to_date("encounter_date").alias("d"),
                    (F.floor(u("px_n") * 3) + 1).cast("int").alias("n"),
                    F.floor(u("px_base") * m).cast("bigint").alias("b"))
            .select("encounter_id", "d", "b",
                    F.explode(F.sequence(F.lit(1), F.least("n", F.lit(m)))).alias("k"))
            .withColumn("idx", F.pmod(F.col("b") + F.lit(step) * (F.col("k") - 1), F.lit(m)) + 1))
    out = rows.join(codes, "idx").select(
        (F.col("encounter_id") * 10 + F.col("k")).alias("encounter_procedure_id"),
        "encounter_id", "procedure_id", F.col("d").alias("procedure_date"))
    return conform(out, SOURCES["encounter_procedures"])


def generate_billing(encounters: DataFrame, seed: int = SEED) -> DataFrame:
    """One claim for 88% of encounters, amounts by type, allowed at 55-90%,
    filed 1-21 days after discharge, Paid / Pending / Denied by share."""
    def u(name):
        return draw(seed, "encounter_id", name)

    amount = None
    for t, (lo, hi) in CLAIM_RANGES.items():
        val = between(u("amount"), lo, hi)
        amount = (F.when(F.col("encounter_type") == t, val) if amount is None
                  else amount.when(F.col("encounter_type") == t, val))
    amount = amount.otherwise(between(u("amount"), *CLAIM_RANGES["Outpatient"]))
    claim = F.round(amount, 2).cast("decimal(12,2)")
    share = between(u("allowed"), *ALLOWED_SHARE)
    lag = F.floor(between(u("lag"), FILING_LAG_DAYS[0], FILING_LAG_DAYS[1] + 1)).cast("int")
    rows = encounters.where(u("claim") < F.lit(CLAIM_SHARE)).select(
        (F.col("encounter_id") * 10 + 1).alias("billing_id"), "encounter_id",
        claim.alias("claim_amount"),
        F.round(claim.cast("double") * share, 2).cast("decimal(12,2)").alias("allowed_amount"),
        F.date_add(F.to_date(F.coalesce("discharge_date", "encounter_date")), lag)
        .alias("claim_date"),
        _pick(u("status"), STATUS_SHARES).alias("claim_status"))
    return conform(rows, SOURCES["billing"])


def generate_volume(code_books: dict, n_patients: int, seed: int = SEED,
                    first_patient_id: int = 10 ** 10,
                    first_encounter_id: int = 10 ** 11) -> dict:
    """Stand-in patients, encounters, diagnoses, procedures and claims built on
    the given code books: ``n_patients`` patients with ten encounters each."""
    spark = code_books["providers"].sparkSession
    patients = generate_patients(spark, n_patients, first_patient_id, seed)
    encounters = generate_encounters(code_books["providers"], code_books["departments"],
                                     patients, n_patients * ENCOUNTERS_PER_PATIENT,
                                     first_encounter_id, seed)
    return {"patients": patients, "encounters": encounters,
            "encounter_diagnoses": generate_diagnoses(code_books["diagnoses"], encounters, seed),
            "encounter_procedures": generate_procedures(code_books["procedures"], encounters,
                                                        seed),
            "billing": generate_billing(encounters, seed)}
