"""Streaming merges of the claim and patient change feeds.

Each feed is read with ``readStream`` and merged batch by batch with
``foreachBatch`` into versioned tables of a warehouse store:

* the latest version per key is kept by comparing the version timestamp, so a
  version that arrives after a newer one never replaces it, and replays change
  nothing;
* each micro-batch publishes its tables in one manifest commit named after the
  batch id, so when a restart replays a batch whose commit already landed, the
  batch is recognised and skipped. Together with the stream checkpoint this
  gives exactly-once results across stops and restarts;
* state is layered: a base version plus one small change version per batch.
  A batch reads only the current rows of its own keys (a semi-join against the
  layers) and writes only the rows it changes, so its cost follows the batch,
  not the size of the state. Every ``COMPACT_EVERY`` batches the layers are
  folded into a new base.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.columns import UNKNOWN_KEY, full_name, is_payable
from carestar.operators.keyed import assign_surrogate_keys, latest_per_key
from carestar.plans.dimensions import with_unknown
from carestar.sources.schemas import FEEDS, WAREHOUSE
from carestar.sources.store import WarehouseStore, publish_table

CLAIM_COLUMNS = ["billing_id", "encounter_id", "claim_amount", "allowed_amount", "claim_date",
                 "claim_status"]
PATIENT_COLUMNS = ["patient_id", "first_name", "last_name", "date_of_birth", "gender", "mrn"]


def _reader(spark: SparkSession, schema, file_name: str | None):
    """A Parquet stream reader over a landing folder, optionally limited to the
    files named ``file_name`` (a glob) in it."""
    reader = spark.readStream.schema(schema)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader


def feed_location(path: str) -> tuple:
    """(folder, file glob) for a feed given as a folder or as one file."""
    import os

    from carestar.session import local_path

    local = local_path(path)
    if local is not None and os.path.isfile(local):
        folder, name = os.path.split(path.rstrip("/"))
        return folder, name
    return path, None


COMPACT_EVERY = 20


def _layers(store: WarehouseStore, base: str, changes: str) -> list:
    """Paths of the latest published base and of the change versions after it."""
    rows = sorted((r for r in store.manifest() if r["state"] == "published"),
                  key=lambda r: r["seq"])
    paths, since = [], None
    for r in rows:
        if r["table_name"] == base:
            paths, since = [r["path"]], r["seq"]
        elif r["table_name"] == changes and since is not None:
            paths.append(r["path"])
    return paths


def _read_layers(store: WarehouseStore, base: str, changes: str) -> DataFrame:
    return store.spark.read.parquet(*_layers(store, base, changes))


def _batch_done(store: WarehouseStore, batch_id: int) -> bool:
    return any(r["load_id"] == f"batch-{batch_id}" and r["state"] == "published"
               for r in store.manifest())


def _commit(store: WarehouseStore, batch_id: int, tables: dict) -> None:
    lid = f"batch-{batch_id}"
    entries = []
    for name, df in tables.items():
        path, n = store.write_version(name, df, lid)
        entries.append((lid, name, path, n))
    store.record(entries, "published")


# ---------------------------------------------------------------------------
# Claims
# ---------------------------------------------------------------------------

CLAIM_BASE, CLAIM_CHANGES = "claim_state", "claim_changes"
MONEY_BASE, MONEY_CHANGES = "encounter_money", "encounter_money_changes"
MONEY_SCHEMA = "encounter_id bigint, n bigint, c decimal(24,2), a decimal(24,2)"


def encounter_money(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Per encounter of ``encounters``: payable claim count and totals."""
    agg = (claims.where(is_payable("claim_status") & F.col("encounter_id").isNotNull())
           .groupBy("encounter_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("claim_amount").alias("c"),
                F.sum("allowed_amount").alias("a")))
    return (encounters.select("encounter_id").join(agg, "encounter_id", "left")
            .select("encounter_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("claim_count"),
                    F.coalesce("c", F.lit(0)).cast("decimal(14,2)").alias("total_claim_amount"),
                    F.coalesce("a", F.lit(0)).cast("decimal(14,2)").alias("total_allowed_amount")))


def _contribution(claims: DataFrame, sign: int) -> DataFrame:
    """Signed (encounter_id, n, c, a) contributions of payable claims."""
    return (claims.where(is_payable("claim_status") & F.col("encounter_id").isNotNull())
            .select("encounter_id", F.lit(sign).cast("bigint").alias("n"),
                    (F.coalesce("claim_amount", F.lit(0)) * sign).cast("decimal(24,2)").alias("c"),
                    (F.coalesce("allowed_amount", F.lit(0)) * sign).cast("decimal(24,2)")
                    .alias("a")))


def start_claim_state(store: WarehouseStore, encounters: DataFrame, billing: DataFrame) -> None:
    """Seed the claim state and the per-encounter money from the billing extract."""
    if CLAIM_BASE in store.published():
        return
    state = billing.select(*CLAIM_COLUMNS,
                           F.lit(None).cast("timestamp_ntz").alias("received_at"))
    money = (_contribution(billing, 1).groupBy("encounter_id")
             .agg(F.sum("n").alias("n"), F.sum("c").alias("c"), F.sum("a").alias("a")))
    _commit(store, -1, {CLAIM_BASE: state, MONEY_BASE: money})


def current_claims(store: WarehouseStore) -> DataFrame:
    """The latest version of every claim across the state layers."""
    return latest_per_key(_read_layers(store, CLAIM_BASE, CLAIM_CHANGES), "billing_id",
                          "received_at")


def current_money(store: WarehouseStore, encounters: DataFrame) -> DataFrame:
    """Per encounter of ``encounters``: the base totals plus every change."""
    layers = _read_layers(store, MONEY_BASE, MONEY_CHANGES)
    tot = layers.groupBy("encounter_id").agg(F.sum("n").alias("n"), F.sum("c").alias("c"),
                                             F.sum("a").alias("a"))
    return (encounters.select("encounter_id").join(tot, "encounter_id", "left")
            .select("encounter_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("claim_count"),
                    F.coalesce("c", F.lit(0)).cast("decimal(14,2)").alias("total_claim_amount"),
                    F.coalesce("a", F.lit(0)).cast("decimal(14,2)").alias("total_allowed_amount")))


def compact_claims(store: WarehouseStore, label: str) -> None:
    """Fold the claim and money layers into new bases."""
    money = (_read_layers(store, MONEY_BASE, MONEY_CHANGES).groupBy("encounter_id")
             .agg(F.sum("n").alias("n"), F.sum("c").alias("c"), F.sum("a").alias("a")))
    lid = f"compact-{label}"
    entries = []
    for name, df in ((CLAIM_BASE, current_claims(store)), (MONEY_BASE, money)):
        path, n = store.write_version(name, df, lid)
        entries.append((lid, name, path, n))
    store.record(entries, "published")


def claim_batch_merger(store: WarehouseStore, encounters: DataFrame | None = None):
    """foreachBatch function merging claim versions into the layered state.

    For each claim in the batch only a strictly newer version than the current
    one is applied; its money change is the new version's payable contribution
    minus the old one's, which also moves a claim between encounters.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        if _batch_done(store, batch_id):
            return
        latest = latest_per_key(batch.select(*CLAIM_COLUMNS, "received_at"), "billing_id",
                                "received_at")
        ids = latest.select("billing_id")
        cur = latest_per_key(_read_layers(store, CLAIM_BASE, CLAIM_CHANGES)
                             .join(ids, "billing_id", "left_semi"), "billing_id", "received_at")
        old = cur.select("billing_id", *[F.col(c).alias(f"old_{c}") for c in
                                         CLAIM_COLUMNS[1:] + ["received_at"]],
                         F.lit(True).alias("_known"))
        j = latest.join(old, "billing_id", "left")
        newer = j.where(F.col("_known").isNull() | F.col("old_received_at").isNull()
                        | (F.col("received_at") > F.col("old_received_at")))
        lid = f"batch-{batch_id}"
        cpath, cn = store.write_version(CLAIM_CHANGES, newer.select(*CLAIM_COLUMNS, "received_at"),
                                        lid)
        applied = store.read(cpath)
        was = (newer.where(F.col("_known").isNotNull())
               .select(*[F.col(f"old_{c}").alias(c) for c in CLAIM_COLUMNS[1:]]))
        delta = (_contribution(applied, 1).unionByName(_contribution(was, -1))
                 .groupBy("encounter_id")
                 .agg(F.sum("n").alias("n"), F.sum("c").alias("c"), F.sum("a").alias("a")))
        mpath, mn = store.write_version(MONEY_CHANGES, delta, lid)
        store.record([(lid, CLAIM_CHANGES, cpath, cn), (lid, MONEY_CHANGES, mpath, mn)],
                     "published")
        if len(_layers(store, CLAIM_BASE, CLAIM_CHANGES)) > COMPACT_EVERY:
            compact_claims(store, str(batch_id))

    return merge


def run_claim_stream(spark: SparkSession, source_path: str, store: WarehouseStore,
                     encounters: DataFrame, billing: DataFrame, checkpoint: str,
                     max_files_per_trigger: int | None = None,
                     file_name: str | None = None) -> DataFrame:
    """Process every available claim version and return per-encounter money."""
    start_claim_state(store, encounters, billing)
    reader = _reader(spark, FEEDS["claim_updates"].schema, file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (reader.parquet(source_path).writeStream
         .foreachBatch(claim_batch_merger(store, encounters))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    # Publish the per-encounter measures as one table once the stream is drained.
    money = current_money(store, encounters)
    return store.publish_many({"encounter_money_current": money}, "money")[
        "encounter_money_current"]


# ---------------------------------------------------------------------------
# Patients
# ---------------------------------------------------------------------------

PATIENT_BASE, PATIENT_CHANGES = "patient_state", "patient_changes"


def start_patient_state(store: WarehouseStore, patients: DataFrame) -> None:
    if PATIENT_BASE in store.published():
        return
    dim = store.current("dim_patient")
    if dim is not None:
        # Members of a loaded warehouse keep their keys, also those that the extract lacks.
        dim = dim.where(F.col("patient_key") != UNKNOWN_KEY)
        patients = patients.select(*PATIENT_COLUMNS).unionByName(
            dim.join(patients.select("patient_id"), "patient_id", "left_anti").select(*PATIENT_COLUMNS))
    keys = assign_surrogate_keys(dim, patients, "patient_id", "patient_key")
    state = (patients.select(*PATIENT_COLUMNS,
                             F.lit(None).cast("timestamp_ntz").alias("changed_at"))
             .join(keys.select("patient_id", "patient_key"), "patient_id"))
    _commit(store, -1, {PATIENT_BASE: state})


def current_patients(store: WarehouseStore) -> DataFrame:
    return latest_per_key(_read_layers(store, PATIENT_BASE, PATIENT_CHANGES), "patient_id",
                          "changed_at")


def patient_batch_merger(store: WarehouseStore):
    """foreachBatch function applying patient images as Type 1 overwrites.

    A known patient keeps its surrogate key; a new one gets the next free key.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        if _batch_done(store, batch_id):
            return
        latest = latest_per_key(batch.select(*PATIENT_COLUMNS, "changed_at"), "patient_id",
                                "changed_at")
        layers = _read_layers(store, PATIENT_BASE, PATIENT_CHANGES)
        cur = latest_per_key(layers.join(latest.select("patient_id"), "patient_id",
                                         "left_semi"), "patient_id", "changed_at")
        old = cur.select("patient_id", F.col("changed_at").alias("old_changed_at"),
                         F.col("patient_key").alias("old_key"), F.lit(True).alias("_known"))
        keys = assign_surrogate_keys(layers.select("patient_id", "patient_key"), latest,
                                     "patient_id", "patient_key").where("is_new")
        newer = (latest.join(old, "patient_id", "left")
                 .where(F.col("_known").isNull() | F.col("old_changed_at").isNull()
                        | (F.col("changed_at") > F.col("old_changed_at")))
                 .join(keys.select("patient_id", F.col("patient_key").alias("new_key")),
                       "patient_id", "left")
                 .select(*PATIENT_COLUMNS, "changed_at",
                         F.coalesce("old_key", "new_key").alias("patient_key")))
        _commit(store, batch_id, {PATIENT_CHANGES: newer})
        if len(_layers(store, PATIENT_BASE, PATIENT_CHANGES)) > COMPACT_EVERY:
            path, n = store.write_version(PATIENT_BASE, current_patients(store),
                                          f"compact-{batch_id}")
            store.record([(f"compact-{batch_id}", PATIENT_BASE, path, n)], "published")

    return merge


def run_patient_stream(spark: SparkSession, source_path: str, store: WarehouseStore,
                       patients: DataFrame, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       file_name: str | None = None) -> DataFrame:
    """Process every available patient image and return the current patients.

    They are published as the store's dim_patient, under the keys it has for them already.
    """
    start_patient_state(store, patients)
    reader = _reader(spark, FEEDS["patient_updates"].schema, file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (reader.parquet(source_path).writeStream
         .foreachBatch(patient_batch_merger(store))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    current = current_patients(store).withColumn("full_name", full_name("first_name", "last_name"))
    dim = publish_table(store, "dim_patient", with_unknown(spark, "dim_patient", current), WAREHOUSE["dim_patient"],
                        dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    return dim.where(F.col("patient_key") != UNKNOWN_KEY).select(
        "patient_id", "patient_key", "mrn", "first_name", "last_name", "full_name", "date_of_birth", "gender")
