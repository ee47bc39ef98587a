"""Labelled training rows: a fixed share held out, and a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the share that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents outside the held-out share: ``docs``' columns and ``label``.

    Rows are chosen by a hash of their id, so the choice is random but fixed.
    Null labels are ignored; of several labels of one document the largest counts.
    """
    chosen = _usable(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.join(F.broadcast(chosen), "doc_id")  # two numbers per row, and at most ``rows`` of them


def _usable(labels: DataFrame, label: str) -> DataFrame:
    """The largest label of each document outside the held-out share."""
    return (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
            .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
