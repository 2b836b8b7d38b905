"""Change feeds: patient images and claim versions merged into the extracts.

Both feeds arrive in no particular order and contain exact replays. The latest
version per key is chosen by a max aggregate over (timestamp, row), which Spark
reduces map-side, so a key that changes often never gathers into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.columns import ntz
from carestar.operators.keyed import assign_surrogate_keys, latest_per_key, upsert

PATIENT_ATTRS = ["mrn", "first_name", "last_name", "date_of_birth", "gender"]
INITIAL_VALID_FROM = dt.datetime(2024, 1, 1)


def latest_patient_images(patient_updates: DataFrame) -> DataFrame:
    """The latest image of each patient, by changed_at."""
    return latest_per_key(patient_updates, "patient_id", "changed_at")


def upsert_patients_from_updates(patients: DataFrame, patient_updates: DataFrame) -> DataFrame:
    """Type 1 merge of the latest patient images into patients; NULLs overwrite,
    new patients are inserted, none is deleted."""
    latest = latest_patient_images(patient_updates).drop("changed_at")
    return upsert(patients, latest.select(*patients.columns), "patient_id")


def latest_claim_versions(claim_updates: DataFrame) -> DataFrame:
    return latest_per_key(claim_updates, "billing_id", "received_at")


def apply_claim_updates(billing: DataFrame, claim_updates: DataFrame) -> DataFrame:
    """The latest received version of each claim replaces every column; late new
    claims are inserted; nothing is deleted."""
    latest = latest_claim_versions(claim_updates).drop("received_at")
    return upsert(billing, latest.select(*billing.columns), "billing_id")


def insert_new_claims(billing: DataFrame, claim_updates: DataFrame) -> DataFrame:
    """Add claims whose billing_id billing lacks, as first received; existing
    claims stay untouched even when the feed holds newer versions of them."""
    fresh = claim_updates.join(billing.select("billing_id"), "billing_id", "left_anti")
    first = latest_per_key(fresh, "billing_id", "received_at", earliest=True)
    return billing.unionByName(first.select(*billing.columns))


def patient_surrogate_keys(patients: DataFrame, patient_updates: DataFrame) -> DataFrame:
    """Keys for every patient: first for the extract, then for ids first seen in
    the feed. Returns (patient_id, patient_key, is_new)."""
    first = assign_surrogate_keys(None, patients, "patient_id", "patient_key")
    both = assign_surrogate_keys(first.select("patient_id", "patient_key"), patient_updates,
                                 "patient_id", "patient_key")
    return both


def inferred_patients(encounters: DataFrame, patients: DataFrame, patient_updates: DataFrame,
                      known_keys: DataFrame | None = None) -> DataFrame:
    """Key-only members for patients that encounters name but patients lacks,
    filled in from their latest image once it arrives.

    ``known_keys`` holds (patient_id, patient_key) already assigned (for example
    the published dim_patient); by default keys are assigned to patients first.
    """
    if known_keys is None:
        known_keys = assign_surrogate_keys(None, patients, "patient_id", "patient_key")
    known_keys = known_keys.select("patient_id", "patient_key")
    ids = (encounters.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
           .join(patients.select("patient_id"), "patient_id", "left_anti"))
    keys = (assign_surrogate_keys(known_keys, ids, "patient_id", "patient_key")
            .join(ids, "patient_id", "left_semi"))
    images = latest_patient_images(patient_updates).join(ids, "patient_id", "left_semi")
    j = keys.join(images.withColumn("_img", F.lit(True)), "patient_id", "left")
    return j.select("patient_id", "patient_key", F.col("_img").isNull().alias("is_inferred"),
                    *PATIENT_ATTRS)


def inferred_member_rows(dim_patient: DataFrame, encounters: DataFrame, patients: DataFrame,
                         patient_updates: DataFrame) -> DataFrame:
    """The dimension rows of inferred patients (ids encounters name but the
    extract lacks), flagged by whether their record has arrived in the feed."""
    ids = (encounters.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
           .join(patients.select("patient_id"), "patient_id", "left_anti"))
    arrived = patient_updates.select("patient_id").distinct().withColumn("_img", F.lit(True))
    return (dim_patient.join(ids, "patient_id", "left_semi").join(arrived, "patient_id", "left")
            .select("patient_id", "patient_key", F.col("_img").isNull().alias("is_inferred"),
                    *PATIENT_ATTRS))


def scd2_patient_history(patients: DataFrame, patient_updates: DataFrame,
                         initial_valid_from=INITIAL_VALID_FROM,
                         bucket_unit: str = "day") -> DataFrame:
    """Type 2 patient history: a version per change of any tracked attribute.

    Each extract row is version 1 from ``initial_valid_from``; a patient known
    only from the feed starts at its earliest image. Images are taken in
    changed_at order, and one opens a version only when an attribute differs from
    the previous one (NULL equals NULL; case and spacing count).

    No window spans one patient's whole history: rows are ordered within
    (patient, day) buckets, and each bucket learns what precedes and follows it
    from one summary row per bucket, ordered per patient. So a patient with a
    very long change history is spread over many tasks.
    """
    base = patients.select("patient_id", *PATIENT_ATTRS,
                           ntz(initial_valid_from).alias("ts"),
                           F.lit(0).alias("src"))
    imgs = (patient_updates.select("patient_id", *PATIENT_ATTRS,
                                   F.col("changed_at").alias("ts"), F.lit(1).alias("src"))
            .distinct())
    rows = (base.unionByName(imgs)
            .withColumn("b", F.date_trunc(bucket_unit, F.col("ts")))
            .withColumn("attrs", F.struct(*PATIENT_ATTRS)))

    # Change detection: the previous row is in the same bucket, or it is the
    # last row of the patient's previous non-empty bucket.
    w = Window.partitionBy("patient_id", "b").orderBy("ts", "src")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lvl1 = (rows.withColumn("prev_in", F.lag("attrs").over(w))
            .withColumn("rn", F.row_number().over(w))
            .withColumn("last_in", F.last("attrs").over(whole)))
    wb = Window.partitionBy("patient_id").orderBy("b")
    buckets = (lvl1.where(F.col("rn") == 1)
               .select("patient_id", "b", F.lag("last_in").over(wb).alias("prev_bucket")))
    joined = lvl1.join(buckets, ["patient_id", "b"])
    prev = F.when(F.col("rn") == 1, F.col("prev_bucket")).otherwise(F.col("prev_in"))
    same = F.lit(True)
    for a in PATIENT_ATTRS:
        same = same & F.col(f"attrs.{a}").eqNullSafe(F.col(f"_p.{a}"))
    kept = (joined.withColumn("_p", prev)
            .where(F.col("_p").isNull() | ~same)
            .select("patient_id", "b", "ts", "src", *PATIENT_ATTRS))

    # Version numbers and validity: counts and first starts of kept rows per
    # bucket, laid end to end per patient.
    wk = Window.partitionBy("patient_id", "b").orderBy("ts", "src")
    wkw = wk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    k1 = (kept.withColumn("k", F.row_number().over(wk))
          .withColumn("next_in", F.lead("ts").over(wk))
          .withColumn("n_in", F.count(F.lit(1)).over(wkw))
          .withColumn("first_in", F.first("ts").over(wkw)))
    kb = (k1.where(F.col("k") == 1)
          .select("patient_id", "b",
                  F.coalesce(F.sum("n_in").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0)).alias("before"),
                  F.lead("first_in").over(wb).alias("next_bucket")))
    out = k1.join(kb, ["patient_id", "b"])
    valid_to = F.coalesce("next_in", "next_bucket")
    return out.select("patient_id", (F.col("before") + F.col("k")).cast("int").alias("version"),
                      F.col("ts").alias("valid_from"), valid_to.alias("valid_to"),
                      valid_to.isNull().alias("is_current"), *PATIENT_ATTRS)
