"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each is a function of ``(spark, docs,
data_dir)``; its result is written as Parquet and read again as the next one's
``docs``.  All but the last return the columns of the documents they were given.
A null text counts as the empty one, repeated rows count as copies, and further
columns pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicvote.llm import jobs, packing, quality_classifier, quality_rules, secrets, simhash, tables


def _whole(docs: DataFrame) -> DataFrame:
    """Each document as one column, so that no other column can clash with its own."""
    return docs.select(F.struct("*").alias("document"), "lang", "source")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a base rule or are outliers of their language and source."""
    tables.prepare(spark)
    judged = quality_rules.judge(_whole(docs), "document.text")
    return judged.where("quality.kept").select("document.*")


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier, fitted on the labelled documents, scores as bad."""
    labelled, labels = (tables.read(spark, data_dir, name) for name in ("documents", "labels"))
    scored = quality_classifier.score(spark, quality_classifier.fit(labelled, labels, "quality"))
    return docs.where(scored("text") >= jobs.GOOD_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    tables.prepare(spark)
    return simhash.one_of_each_group(docs, jobs.SHINGLE_WORDS, jobs.RADIUS_BITS)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask live-looking credentials; widely copied examples and all documents stay."""
    tables.prepare(spark)
    found = secrets.scan(_whole(docs), F.col("source"), F.col("document.doc_id"), "document.text")
    text = secrets.redact(F.col("document.text"), F.col("secrets"))
    document = F.col("document").withField("text", text)
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return found.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of packed training sequences: their place there, document and token ids."""
    tables.prepare(spark)
    pieces = jobs.token_pieces(docs.select("doc_id", "text"))
    placed = packing.pack(pieces.select("row", "doc_id", "piece", "length"), jobs.SEQUENCE_TOKENS, ["row", "piece"])
    return packing.with_ids(placed, pieces, ["row", "piece"]).select(
        "sequence_id", "offset", "doc_id", "piece", "length", "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", classify_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = tables.read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = tables.keep(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
