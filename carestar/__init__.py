"""carestar: a hospital-encounter star-schema warehouse built as Spark DataFrame jobs.

The package loads normalized operational extracts (patients, providers, encounters,
diagnoses, procedures, claims) into a dimensional warehouse with stable surrogate
keys and repeatable Type 1 upserts, answers four business questions from either
model, audits the warehouse against its sources and keeps it current from change
feeds, in batch or as a stream.

Sub-packages:
    sources    declared schemas, source readers and the versioned warehouse store
    functions  column expressions shared by every job (date keys, ages, checks)
    operators  reusable table operators (keyed upserts, surrogate keys, as-of lookup,
               constraint checks, parity comparisons)
    plans      the jobs themselves: dimensions, fact, bridges, reports, audits,
               refreshes, the full load and the stand-in data generators
    streaming  Structured Streaming versions of the two change feeds
"""

from carestar.session import get_session, work_dir

__all__ = ["get_session", "work_dir"]
