"""The full warehouse load and its resumption.

Tables are built in dependency order (calendar, dimensions, provider, fact,
bridges). Each is written once to a staged version and read back, so later
steps and the validation read files rather than recomputing lineage, and a lost
executor only costs the step it was running. When all eleven are staged, every
table is checked for duplicate keys, NULLs in required columns, over-long
strings and keys missing from their dimension. Only if nothing is violated are
the eleven versions published together, in one manifest commit.

A load that stops part-way leaves staged versions (each complete, recorded only
after its write succeeded) and perhaps a half-written folder, which no manifest
row names and so is never read. Running the load again with the same load id
reuses the staged tables and builds the rest.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F, types as T

from carestar.operators.constraints import constraint_violations
from carestar.plans import dimensions as D
from carestar.plans import facts as FX
from carestar.session import work_dir
from carestar.plans.reports import diagnosis_revenue_shares, star_pair_counts
from carestar.sources.schemas import (DIAGNOSIS_SHARES, PAIR_SUMMARY, SOURCE_ORDER, WAREHOUSE,
                                      WAREHOUSE_ORDER)
from carestar.sources.store import (FULL_LOAD, WarehouseStore, conform, new_load_id,
                                    publish_table)
from carestar.sources.tables import source_tables, table_path

SUMMARY_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                               T.StructField("row_count", T.LongType()),
                               T.StructField("check_name", T.StringType()),
                               T.StructField("column_name", T.StringType()),
                               T.StructField("violations", T.LongType())])

# Dependency levels of the warehouse tables.
LEVELS = (("dim_date", "dim_specialty", "dim_department", "dim_patient", "dim_encounter_type",
           "dim_diagnosis", "dim_procedure"),
          ("dim_provider",),
          ("fact_encounters",),
          ("bridge_encounter_diagnoses", "bridge_encounter_procedures"))


class LoadRejected(RuntimeError):
    """The staged warehouse violated a constraint; nothing was published."""

    def __init__(self, violations: list):
        super().__init__(f"{len(violations)} constraint checks failed: {violations[:5]}")
        self.violations = violations


def build_table(spark: SparkSession, name: str, src: dict, built: dict, prev: dict,
                calendar=(D.CALENDAR_START, D.CALENDAR_END),
                infer_members: bool = False) -> DataFrame:
    """One warehouse table from the sources, the tables built so far in this load
    and the previously published version. ``infer_members`` adds key-only
    patients for ids that encounters name but patients lacks."""
    p = prev.get(name)
    if name == "dim_date":
        return D.dim_date(spark, calendar[0], calendar[1], p)
    if name == "dim_specialty":
        return D.dim_specialty(spark, src["specialties"], p)
    if name == "dim_department":
        return D.dim_department(spark, src["departments"], p)
    if name == "dim_patient":
        return D.dim_patient(spark, src["patients"], p,
                             src["encounters"] if infer_members else None)
    if name == "dim_encounter_type":
        return D.dim_encounter_type(spark, p)
    if name == "dim_diagnosis":
        return D.dim_diagnosis(spark, src["diagnoses"], p)
    if name == "dim_procedure":
        return D.dim_procedure(spark, src["procedures"], p)
    if name == "dim_provider":
        return D.dim_provider(spark, src["providers"], built["dim_specialty"],
                              built["dim_department"], p)
    if name == "fact_encounters":
        return FX.fact_encounters(src, built, p)
    if name == "bridge_encounter_diagnoses":
        return FX.bridge_diagnoses(src, built["fact_encounters"], built["dim_diagnosis"], p)
    if name == "bridge_encounter_procedures":
        return FX.bridge_procedures(src, built["fact_encounters"], built["dim_procedure"], p)
    raise KeyError(name)


def stage_tables(spark: SparkSession, src: dict, store: WarehouseStore, load_id: str,
                 names=WAREHOUSE_ORDER, load_ts=None, builders: dict | None = None,
                 infer_members: bool = False, job: str = FULL_LOAD) -> dict:
    """Build and stage ``names`` in order, reusing tables this load already staged.

    ``builders`` may replace the builder of a table (a refresh supplies its own
    fact); the default builds from the sources.
    """
    load_ts = load_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    prev = store.tables()
    done = store.staged(load_id)
    built = {t: store.read(r["path"], t) for t, r in done.items()}

    def stage(name):
        make = (builders or {}).get(name)
        df = (make(built, prev) if make else
              build_table(spark, name, src, built, prev, infer_members=infer_members))
        path, n = store.write_version(name, conform(df, store.specs[name], load_ts), load_id)
        store.record([(load_id, name, path, n)], "staged", job)
        return name, store.read(path, name)

    # Tables of one level depend only on earlier levels, so their jobs are
    # submitted together and share the cluster.
    for level in LEVELS:
        todo = [n for n in level if n in names and n not in built]
        if len(todo) == 1:
            built.update([stage(todo[0])])
        elif todo:
            with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                built.update(pool.map(stage, todo))
    return built


def publish_staged(spark: SparkSession, store: WarehouseStore, load_id: str) -> DataFrame:
    """Validate the staged tables of a load and publish them together.

    Raises LoadRejected, publishing nothing, when a check fails.
    """
    staged = store.staged(load_id)
    tables = {t: store.read(r["path"], t) for t, r in staged.items()}

    def violations(name):
        df = constraint_violations(tables[name], store.specs[name], tables, name)
        return df.where("violations > 0").collect()

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        bad = [r for rows in pool.map(violations, list(tables)) for r in rows]
    if bad:
        store.record([(load_id, t, r["path"], r["row_count"]) for t, r in staged.items()],
                     "rejected")
        raise LoadRejected([r.asDict() for r in bad])
    store.record([(load_id, t, r["path"], r["row_count"]) for t, r in staged.items()],
                 "published")
    return summary(spark, store, staged.keys())


def summary(spark: SparkSession, store: WarehouseStore, names=WAREHOUSE_ORDER) -> DataFrame:
    pub = store.published()
    rows = [(t, int(pub[t]["row_count"]), None, None, None)
            for t in WAREHOUSE_ORDER if t in names and t in pub]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def build_warehouse(spark: SparkSession, src: dict, store: WarehouseStore,
                    load_id: str | None = None, infer_members: bool = False,
                    builders: dict | None = None) -> DataFrame:
    """Stage, validate and publish the eleven tables, and note the load in the audit.

    Returns a row for each published table; raises LoadRejected, with nothing
    published, if a check fails.
    """
    began = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    load_id = load_id or new_load_id()
    stage_tables(spark, src, store, load_id, infer_members=infer_members, builders=builders)
    published = publish_staged(spark, store, load_id)
    store.append_load_audit(load_id, FULL_LOAD, began)
    publish_derived(store)
    return published


def load_warehouse(spark: SparkSession, src: dict, store: WarehouseStore,
                   load_id: str | None = None, infer_members: bool = False) -> DataFrame:
    """Full, repeatable load of the eleven warehouse tables.

    Returns (table_name, row_count, check_name, column_name, violations): a row
    with its row_count for each published table, or, when a constraint fails, a
    row for each failed check with nothing published. Of a compound key, column_name is the
    first column. A second run over the same sources gives identical tables;
    surrogate keys already published are kept. The load audit notes when the
    load began, which is where an incremental load goes on.
    """
    try:
        return build_warehouse(spark, src, store, load_id, infer_members)
    except LoadRejected as rejected:
        return spark.createDataFrame(
            [(v["table_name"], None, "primary_key" if v["check_name"] == "unique" else v["check_name"],
              v["column_name"].split(",")[0], v["violations"]) for v in rejected.violations],
            SUMMARY_SCHEMA)


def load_patient_history(spark: SparkSession, src: dict, patient_updates: DataFrame,
                         store: WarehouseStore) -> DataFrame:
    """Full load with a dim_patient that keeps history, into a store of HISTORY_WAREHOUSE.

    Every encounter points at its patient's version valid on admission. Returns
    (encounter_id, patient_key, patient_id, version) of the published fact.
    """
    build_warehouse(spark, src, store, builders={
        "dim_patient": lambda built, prev: D.dim_patient_history(
            spark, src["patients"], patient_updates, prev.get("dim_patient"))})
    wh = store.tables()
    return (wh["fact_encounters"].select("encounter_id", "patient_key")
            .join(wh["dim_patient"].select("patient_key", "patient_id", "version"), "patient_key")
            .select("encounter_id", "patient_key", "patient_id", "version"))


def publish_derived(store: WarehouseStore) -> None:
    """Make the tables that follow from the published ones anew: pair counts and revenue shares."""
    publish_pair_summary(store)
    publish_table(store, "diagnosis_revenue_shares", diagnosis_revenue_shares(store.tables()), DIAGNOSIS_SHARES)


def publish_pair_summary(store: WarehouseStore) -> DataFrame:
    """Rebuild the stored pair counts whole from the published bridges, so the
    top-pairs question becomes a read of one table."""
    return publish_table(store, "pair_summary", star_pair_counts(store.tables()), PAIR_SUMMARY)


def resume_warehouse_load(spark: SparkSession, src: dict, store: WarehouseStore) -> DataFrame:
    """Complete the most recent interrupted load, or run a new one.

    Tables the interrupted run staged are reused as they are; missing tables and
    half-written folders (never recorded) are built again, in dependency order.
    Published surrogate keys are kept, because every step merges into the
    published version.
    """
    pending = store.unfinished_loads()
    return build_warehouse(spark, src, store, pending[-1] if pending else None).select(
        "table_name", "row_count")


def source_fingerprint(spark: SparkSession, root: str) -> str:
    """A short digest of the source files' paths, sizes and modification times,
    so that a corrected source leads to a new load."""
    files = (spark.read.format("binaryFile")
             .load([table_path(root, n) for n in SOURCE_ORDER])
             .select(F.xxhash64("path", "length", "modificationTime").alias("h")))
    total = files.agg(F.count("h"), F.sum(F.col("h").cast("decimal(30,0)"))).collect()[0]
    return hashlib.sha1(f"{root.rstrip('/')}:{total[0]}:{total[1]}".encode()).hexdigest()[:16]


# Raise this when a load writes other tables or files, so that a warehouse kept from
# an earlier release is loaded anew instead of being taken for a complete one.
LAYOUT = 3

_stores: dict = {}


def warehouse_store(spark: SparkSession, sf_dir: str) -> WarehouseStore:
    """The store of the warehouse built from the sources under ``sf_dir`` (one
    store object per session and folder, so its manifest is read once)."""
    root = f"{work_dir(spark)}/carestar/warehouse/{LAYOUT}-{source_fingerprint(spark, sf_dir)}"
    key = (spark.sparkContext.applicationId, root)
    if key not in _stores:
        _stores[key] = WarehouseStore(spark, root)
    return _stores[key]


def loaded_warehouse(spark: SparkSession, sf_dir: str) -> tuple:
    """(sources, warehouse tables, store) for ``sf_dir``, loading it if needed.

    The warehouse lives in the shared work folder, keyed by the sources, so the
    reports and audits over one set of sources share one load. An interrupted
    load is resumed.
    """
    src = source_tables(spark, sf_dir)
    store = warehouse_store(spark, sf_dir)
    if not store.has_complete_warehouse():
        pending = store.unfinished_loads()
        build_warehouse(spark, src, store, pending[-1] if pending else None)
    return src, store.tables(), store


def loaded_dimension(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The published dimension ``name`` for ``sf_dir``, loading it if needed.

    Only the dimension and those it refers to are loaded and checked, into the
    shared warehouse, where a later full load keeps their keys.
    """
    store = warehouse_store(spark, sf_dir)
    if name not in store.published():
        spec = store.specs[name]
        names = [name, *(parent for _, parent, _ in spec.parents)]
        load_id = new_load_id()
        stage_tables(spark, source_tables(spark, sf_dir), store, load_id, names, job="dimension_load")
        publish_staged(spark, store, load_id)
    return store.current(name)
