"""The warehouse store: versioned Parquet tables behind an append-only manifest.

Every write goes to a new folder; nothing is updated in place or deleted. A
table version becomes visible only when its row is committed to the manifest
(itself a small Parquet table, appended one file per commit), so a reader never
sees a half-written table, and an interrupted load leaves at most staged
versions that the next run can reuse or ignore. This is how keyed merges (Type
1 upserts, insert-if-absent) are published on storage that has no MERGE.

Manifest rows: (load_id, table_name, path, row_count, state, seq, job), where
state is 'staged' (written and complete, not yet published), 'published' or
'rejected', and job names what wrote the row. A version may consist of several
folders, one per line of its path: a table that only grows keeps its old folders
and gets one more. A table that is updated in place is divided into parts by a
hash of its key; a line then reads 'folder|number of parts|parts found there',
and an update writes the parts it touches and takes over the others. Each commit is its own folder under ``_manifest``, written by one Spark job, so
commits from concurrent jobs never share an output committer's temporary
folder; a commit becomes visible when its job commits.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.operators.keyed import replace_rows
from carestar.sources.schemas import STAMPED, WAREHOUSE, TableSpec

MANIFEST_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("job", T.StringType()),
])

FULL_LOAD = "load_warehouse"

AUDIT_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("last_loaded_at", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
])


def conform(df: DataFrame, spec: TableSpec, load_ts=None) -> DataFrame:
    """Project ``df`` onto the declared columns and types of ``spec``.

    Declared columns absent from ``df`` are filled with NULL; ``load_ts`` is added
    as one literal per load for the tables that carry it.
    """
    cols = []
    for name, dtype in spec.columns:
        src = F.col(name) if name in df.columns else F.lit(None)
        cols.append(src.cast(dtype).alias(name))
    if load_ts is not None and spec.name in STAMPED:
        stamp = load_ts.isoformat(sep=" ") if hasattr(load_ts, "isoformat") else load_ts
        cols.append(F.lit(stamp).cast("timestamp_ntz").alias("load_ts"))
    return df.select(*cols)


def _part_of(key: str, parts: int):
    """The part of a row: the partition that ``repartition(parts, key)`` puts it in."""
    return F.pmod(F.hash(key), F.lit(parts)).cast("int")


def _folders(path: str) -> list:
    """The folders that a version's path names."""
    out = []
    for line in filter(None, path.split("\n")):
        folder, *found = line.split("|")
        out += [f"{folder}/part={p}" for p in found[1].split(",") if p] if found else [folder]
    return out


def new_load_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


class WarehouseStore:
    """Versioned tables under one root folder, declared by ``specs``."""

    def __init__(self, spark: SparkSession, root: str, specs: dict = WAREHOUSE):
        self.spark = spark
        self.specs = specs
        self.root = root.rstrip("/")
        self._rows = None
        self._lock = threading.RLock()

    # -- manifest ---------------------------------------------------------
    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def manifest(self) -> list:
        with self._lock:
            return self._manifest()

    def _manifest(self) -> list:
        if self._rows is None:
            try:
                df = self.spark.read.schema(MANIFEST_SCHEMA).parquet(
                    f"{self.manifest_path}/commit-*")
                self._rows = [r.asDict() for r in df.collect()]
            except Exception as exc:  # no manifest yet
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                self._rows = []
        return self._rows

    def _append(self, path: str, schema: T.StructType, rows: list) -> None:
        folder = f"{path}/commit-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)

    def record(self, entries: list, state: str, job: str | None = None) -> None:
        """Commit manifest rows [(load_id, table, path, rows)] in one append."""
        self.manifest()
        seq = time.time_ns()
        rows = [(lid, t, p, int(n), state, seq + i, job)
                for i, (lid, t, p, n) in enumerate(entries)]
        self._append(self.manifest_path, MANIFEST_SCHEMA, rows)
        with self._lock:
            self._rows.extend(dict(zip(MANIFEST_SCHEMA.names, r)) for r in rows)

    # -- versions ---------------------------------------------------------
    def write_version(self, table: str, df: DataFrame, load_id: str) -> tuple:
        """Write ``df`` to a fresh folder and return (path, row_count)."""
        path = f"{self.root}/{table}/{load_id}-{uuid.uuid4().hex[:8]}"
        if table in self.specs and self.specs[table].parted_by:
            # As many parts as the cluster is set up to shuffle into.
            parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            return self._write_parts(path, df, self.specs[table].parted_by, parts)
        df.write.mode("errorifexists").parquet(path)
        n = self.spark.read.parquet(path).count()
        return path, n

    def _write_parts(self, path: str, df: DataFrame, key: str, parts: int) -> tuple:
        # Rows that a join on the key has just brought together aren't shuffled again.
        (df.repartition(parts, key).withColumn("part", _part_of(key, parts))
         .write.mode("errorifexists").partitionBy("part").parquet(path))
        found = {r["part"]: r["n"] for r in self.spark.read.schema("part int").parquet(path)
                 .groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
        return f"{path}|{parts}|{','.join(map(str, sorted(found)))}", sum(found.values())

    def extended(self, table: str, path: str, rows: int) -> tuple:
        """A version with the published rows and those already written under ``path``."""
        row = self.published()[table]
        return f"{row['path']}\n{path}", row["row_count"] + rows

    def update_version(self, table: str, changed: DataFrame, load_id: str) -> tuple:
        """A version in which ``changed`` replaces the published rows with the same key
        or is added to them. Only the parts that it touches are read and written."""
        row, key = self.published()[table], self.specs[table].parted_by
        parts, folder_of = 1, {}
        for line in row["path"].split("\n"):
            folder, count, found = line.split("|")
            parts = int(count)
            folder_of.update({int(p): folder for p in found.split(",") if p})
        touched = {r[0] for r in changed.select(_part_of(key, parts)).distinct().collect()}
        old = self.read("\n".join(f"{folder_of[p]}/part={p}" for p in touched if p in folder_of), table)
        path = f"{self.root}/{table}/{load_id}-{uuid.uuid4().hex[:8]}"
        line, n = self._write_parts(path, replace_rows(old, changed, key), key, parts)
        kept = {}
        for part in sorted(folder_of.keys() - touched):
            kept.setdefault(folder_of[part], []).append(str(part))
        lines = [f"{folder}|{parts}|{','.join(own)}" for folder, own in kept.items()]
        return "\n".join(lines + [line]), row["row_count"] - old.count() + n

    def published(self) -> dict:
        """table -> latest published manifest row."""
        out = {}
        for r in sorted(self.manifest(), key=lambda r: r["seq"]):
            if r["state"] == "published":
                out[r["table_name"]] = r
        return out

    def staged(self, load_id: str) -> dict:
        out = {}
        for r in sorted(self.manifest(), key=lambda r: r["seq"]):
            if r["state"] == "staged" and r["load_id"] == load_id:
                out[r["table_name"]] = r
        return out

    def unfinished_loads(self) -> list:
        """Full loads with staged tables that were neither published nor rejected, oldest
        first. Refreshes start anew from their feeds, so they aren't listed. Loads begun before the latest publication are superseded: their
        tables may be older than the published ones."""
        rows = self.manifest()
        closed = {r["load_id"] for r in rows if r["state"] in ("published", "rejected")}
        latest = max((r["seq"] for r in rows if r["state"] == "published"), default=0)
        begun = {}
        for r in rows:
            if r["state"] == "staged" and r["job"] == FULL_LOAD and r["load_id"] not in closed:
                begun[r["load_id"]] = min(r["seq"], begun.get(r["load_id"], r["seq"]))
        return sorted((i for i, seq in begun.items() if seq > latest), key=begun.get)

    def read(self, path: str, table: str | None = None) -> DataFrame:
        """A published or staged version; warehouse tables are read with their
        declared schema, so no file footer is opened to plan the read."""
        paths = _folders(path)
        if table in self.specs:
            schema = self.specs[table].schema
            if table in STAMPED:
                schema = schema.add("load_ts", T.TimestampNTZType())
            if not paths:
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(*paths)
        return self.spark.read.parquet(*paths)

    def current(self, table: str) -> DataFrame | None:
        row = self.published().get(table)
        return None if row is None else self.read(row["path"], table)

    def tables(self) -> dict:
        """The published version of every table, as DataFrames."""
        return {t: self.read(r["path"], t) for t, r in self.published().items()}

    def publish_many(self, tables: dict, label: str) -> dict:
        """Write several derived tables and publish them in one commit; returns
        them read back from their new versions."""
        load_id = f"{label}-{new_load_id()}"
        entries = []
        for name, df in tables.items():
            path, n = self.write_version(name, df, load_id)
            entries.append((load_id, name, path, n))
        self.record(entries, "published")
        return {t: self.read(p) for _, t, p, _ in entries}

    def clone(self, root: str) -> "WarehouseStore":
        """A new store whose manifest publishes this store's current versions.

        Versions are immutable folders, so the clone shares them without
        copying data; later writes to either store stay private to it.
        """
        other = WarehouseStore(self.spark, root, self.specs)
        pub = self.published()
        if pub:
            other.record([("clone", t, r["path"], r["row_count"]) for t, r in pub.items()],
                         "published")
        audit = [tuple(r) for r in self.load_audit().collect()]
        if audit:
            other._append(other.audit_path, AUDIT_SCHEMA, audit)
        return other

    def has_complete_warehouse(self) -> bool:
        pub = self.published()
        return all(t in pub for t in WAREHOUSE)

    # -- load audit -------------------------------------------------------
    @property
    def audit_path(self) -> str:
        return f"{self.root}/_load_audit"

    def append_load_audit(self, load_id: str, job: str, last_loaded_at) -> None:
        self._append(self.audit_path, AUDIT_SCHEMA,
                     [(load_id, job, last_loaded_at, time.time_ns())])

    def load_audit(self) -> DataFrame:
        try:
            return self.spark.read.schema(AUDIT_SCHEMA).parquet(f"{self.audit_path}/commit-*")
        except Exception:
            return self.spark.createDataFrame([], AUDIT_SCHEMA)


def publish_table(store: WarehouseStore, name: str, df: DataFrame, spec: TableSpec,
                  load_ts=None, load_id: str | None = None) -> DataFrame:
    """Create or reset one table: conform to its declared schema, fill
    defaults (load_ts), write a new version, publish it and read it back."""
    load_id = load_id or new_load_id()
    path, n = store.write_version(name, conform(df, spec, load_ts), load_id)
    store.record([(load_id, name, path, n)], "published")
    return store.read(path, name if name in WAREHOUSE else None)
