"""From raw documents to training samples: filter, deduplicate, decontaminate, pseudonymise, encode.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's docs. All but the last
return the columns of documents. Rows without a doc_id are treated as documents
of their own, one for each different text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from carestar.llm.decontaminate import find_items
from carestar.llm.pseudonyms import document_secret, pseudonymise
from carestar.llm.quality import judge_documents
from carestar.llm.segmentation import default_model, sample_segmentations
from carestar.llm.simhash import near_duplicates
from carestar.llm.tables import saved


def named(docs: DataFrame) -> DataFrame:
    """(doc_id, row): whole rows, so that no column can clash with a stage's own, and an id for each.

    Rows without a doc_id get one made from their text, above all usual ids.
    """
    own = F.lit(1 << 62) + F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1))
    return docs.select(F.coalesce("doc_id", own).alias("doc_id"), F.struct("*").alias("row"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality scorer rejects, abusive ones included."""
    docs = named(docs)
    rejected = judge_documents(spark, docs.select("doc_id", "row.text"), sf_dir).where(~F.col("keep")).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select("row.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once if its row is repeated.

    If different texts share a doc_id, the one with the smallest hash stands for
    it. A row without a doc_id stays if its group holds no document with one.
    """
    docs = named(docs)
    own = F.xxhash64("row.text")
    shared = saved(docs.groupBy("doc_id").agg(F.min(own).alias("low"), F.max(own).alias("high"))
                   .where("low < high").select(F.col("doc_id").alias("shared_id"), "low"), "shared-ids")
    docs = docs.join(shared, (F.col("doc_id") == F.col("shared_id")) & (own > F.col("low")), "left_anti")
    kept = near_duplicates(docs.select("doc_id", "row.text")).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("row.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    docs = named(docs)
    found = find_items(docs.select("doc_id", "row.text"), benchmark).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select("row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put personal data in the texts under pseudonyms."""
    return docs.withColumn("text", pseudonymise(F.col("text"), document_secret(spark)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled segmentations of each text: doc_id, sample, ids, log_probability, inclusion."""
    return sample_segmentations(docs, default_model())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_first_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", hide_personal_data),
    ("sampled encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
