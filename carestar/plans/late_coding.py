"""Diagnoses and procedures coded after the load, brought into a loaded warehouse.

Coders finish charts days after a discharge. Their rows arrive in two feeds, in
any order and with replays. The refresh reads the encounters that the feeds
name, adds the bridge rows that these lack, corrects their counts in the fact,
and brings the stored pair counts up to date. All of it is published together,
so a reader never sees a bridge and its counts disagree, and a second run finds
nothing to add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import UNKNOWN_KEY
from carestar.operators.joins import broadcast_if_small
from carestar.operators.keyed import latest_per_key
from carestar.plans import facts as FX
from carestar.plans.refresh import publish_changes
from carestar.plans.reports import PAIR_LABELS, label_pairs
from carestar.sources.schemas import PAIR_SUMMARY
from carestar.sources.store import WarehouseStore, conform, new_load_id

DX, PX = "bridge_encounter_diagnoses", "bridge_encounter_procedures"


def _rows_of(table: DataFrame, owners: DataFrame, key: str) -> DataFrame:
    """The rows of a large table that belong to a few owners, without a shuffle of the table."""
    return table.join(owners.select(key), key, "left_semi")


def coded_rows(recorded: DataFrame, late: DataFrame, ident: str, owners: DataFrame,
               count: str) -> DataFrame:
    """Junction rows per encounter of ``owners``, each row id of extract and feed counted once."""
    both = (_rows_of(recorded, owners, "encounter_id").select(ident, "encounter_id")
            .unionByName(_rows_of(late, owners, "encounter_id").select(ident, "encounter_id")))
    return both.distinct().groupBy("encounter_id").agg(F.count(F.lit(1)).cast("smallint").alias(count))


def new_pair_counts(old_dx: DataFrame, new_dx: DataFrame, old_px: DataFrame,
                    new_px: DataFrame) -> DataFrame:
    """(diagnosis_key, procedure_key, n): the encounters that new bridge rows add to each pair.

    New diagnoses meet the encounter's old and new procedures, and old diagnoses
    its new procedures. A procedure that the encounter already had is not new.
    """
    dx, px = ["encounter_sk", "diagnosis_key"], ["encounter_sk", "procedure_key"]
    had = old_px.select(*px).distinct()
    more = new_px.select(*px).distinct().join(had, px, "left_anti")
    pairs = (new_dx.select(*dx).join(had.unionByName(more), "encounter_sk")
             .unionByName(old_dx.select(*dx).join(more, "encounter_sk")))
    return pairs.groupBy("diagnosis_key", "procedure_key").agg(F.count(F.lit(1)).alias("n"))


def refreshed_pairs(summary: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored pair counts with the changes added in, and what was added to each."""
    old = summary.select(*PAIR_LABELS, "encounter_count", F.lit(0).cast("bigint").alias("added"))
    new = changes.select(*PAIR_LABELS, "encounter_count", F.col("encounter_count").alias("added"))
    return old.unionByName(new).groupBy(*PAIR_LABELS).agg(
        F.sum("encounter_count").alias("encounter_count"), F.sum("added").alias("added"))


def late_coding_refresh(src: dict, feeds: dict, store: WarehouseStore) -> dict:
    """Add the rows of diagnosis_updates and procedure_updates to a loaded warehouse.

    Rows that name an encounter, diagnosis or procedure the warehouse doesn't know
    are left out of the bridges. Returns the added rows of both bridges by table
    name, and under 'pairs' the refreshed pair counts with their increase.
    """
    wh, load_id = store.tables(), new_load_id()
    late_dx = latest_per_key(feeds["diagnosis_updates"], "encounter_diagnosis_id", "received_at")
    late_px = latest_per_key(feeds["procedure_updates"], "encounter_procedure_id", "received_at")

    def kept(name, df):
        return store.read(store.write_version(name, df, load_id)[0])
    named = late_dx.select("encounter_id").unionByName(late_px.select("encounter_id")).distinct()
    fact = wh["fact_encounters"]
    # Everything below reads these encounters' rows alone.
    owners = kept("late_coded_encounters", fact.join(broadcast_if_small(named), "encounter_id", "left_semi"))
    keys = broadcast_if_small(owners.select("encounter_id", "encounter_sk"))
    old_dx = kept("late_coded_diagnoses", _rows_of(wh[DX], keys, "encounter_sk"))
    old_px = kept("late_coded_procedures", _rows_of(wh[PX], keys, "encounter_sk"))

    new_dx = FX.new_bridge_diagnoses(
        FX.bridge_diagnosis_rows(keys, late_dx, wh["dim_diagnosis"].where(F.col("diagnosis_key") != UNKNOWN_KEY)),
        keys, wh["dim_diagnosis"], old_dx)
    new_px = FX.new_bridge_procedures(
        FX.bridge_procedure_rows(keys, late_px, wh["dim_procedure"].where(F.col("procedure_key") != UNKNOWN_KEY)),
        keys, wh["dim_procedure"], old_px, wh[PX])
    counts = (coded_rows(src["encounter_diagnoses"], late_dx, "encounter_diagnosis_id", keys, "dx")
              .join(coded_rows(src["encounter_procedures"], late_px, "encounter_procedure_id", keys, "px"),
                    "encounter_id", "full"))
    changed = (owners.join(counts, "encounter_id")
               .withColumns({"diagnosis_count": F.coalesce("dx", F.lit(0)),
                             "procedure_count": F.coalesce("px", F.lit(0))})
               .join(owners.select("encounter_id", F.col("diagnosis_count").alias("dx_was"),
                                   F.col("procedure_count").alias("px_was")), "encounter_id")
               .where("diagnosis_count <> dx_was OR procedure_count <> px_was"))
    added = {DX: kept("added_diagnoses", new_dx), PX: kept("added_procedures", new_px)}
    pairs = kept("pair_changes", label_pairs(new_pair_counts(old_dx, added[DX], old_px, added[PX]), wh))
    summary = kept("refreshed_pairs", refreshed_pairs(store.current("pair_summary"), pairs))
    written = publish_changes(store, "late_coding_refresh", {"fact_encounters": changed}, added,
                              {"pair_summary": conform(summary, PAIR_SUMMARY)}, load_id=load_id)
    return {DX: written[DX], PX: written[PX], "pairs": summary}


def added_rows(added: dict, wh: dict) -> DataFrame:
    """Rows added to the bridges, with natural ids in place of keys."""
    encounters = wh["fact_encounters"].select("encounter_sk", "encounter_id")
    dx = (added[DX].join(encounters, "encounter_sk")
          .join(broadcast_if_small(wh["dim_diagnosis"].select("diagnosis_key", "diagnosis_id")), "diagnosis_key")
          .select(F.lit("diagnoses").alias("bridge"), "encounter_id", F.col("diagnosis_id").alias("code_id"),
                  F.lit(None).cast("bigint").alias("encounter_procedure_id"), "diagnosis_sequence",
                  F.lit(None).cast("int").alias("procedure_date_key")))
    px = (added[PX].join(encounters, "encounter_sk")
          .join(broadcast_if_small(wh["dim_procedure"].select("procedure_key", "procedure_id")), "procedure_key")
          .select(F.lit("procedures").alias("bridge"), "encounter_id", F.col("procedure_id").alias("code_id"),
                  "encounter_procedure_id", F.lit(None).cast("smallint").alias("diagnosis_sequence"),
                  "procedure_date_key"))
    return dx.unionByName(px)
