"""Shared inputs of the jobs: tables, class names, vocabulary and saved model.

The class list, the model and the vocabulary statistics are dimension-sized
(six classes, fifteen weight vectors, one count) and are read to the driver
once per job.  Post tables stay distributed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicvote.functions.labels import label_id
from topicvote.operators.features import (project_vocabulary, small_features, with_features,
                                          with_margins)
from topicvote.operators.scoring import PairModel
from topicvote.session import prepare
from topicvote.sources import tables as tb
from topicvote.sources.model_store import latest_complete_model
from topicvote.sources.vectors import Vocabulary, load_word_vectors


class Inputs:
    """Lazy access to one data folder's tables and derived dimensions."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare(spark)
        self.data_dir = data_dir
        self._vocabs: dict[tuple[str, bool], Vocabulary] = {}

    def table(self, name: str) -> DataFrame:
        return tb.read_table(self.spark, self.data_dir, name)

    @cached_property
    def names(self) -> list[str]:
        rows = self.table(tb.TOPIC_CLASSES).orderBy("label").collect()
        return [r["name"] for r in rows]

    @property
    def n_classes(self) -> int:
        return len(self.names)

    def vocab(self, vector_set: str = "lower", lowercase: bool = False) -> Vocabulary:
        key = (vector_set, lowercase)
        if key not in self._vocabs:
            vectors = load_word_vectors(self.table(tb.WORD_VECTORS), vector_set, lowercase)
            self._vocabs[key] = Vocabulary.of(vectors)
        return self._vocabs[key]

    def model(self, version: int | None = None) -> PairModel:
        frame = latest_complete_model(self.table(tb.PAIR_WEIGHTS), version, self.n_classes)
        return PairModel.from_frame(frame, self.n_classes, self.names)

    def labelled(self) -> DataFrame:
        """labelled_batches with ``label_id`` (null for an invalid label)."""
        return self.table(tb.LABELLED_BATCHES).withColumn("label_id", label_id("label", self.n_classes))

    def labelled_valid(self) -> DataFrame:
        return self.labelled().where(F.col("label_id").isNotNull())

    def featurize(self, records: DataFrame, vector_set: str = "lower", lowercase: bool = False,
                  id_col: str = "record_id", text_col: str = "text") -> DataFrame:
        return with_features(records, self.vocab(vector_set, lowercase), id_col, text_col)

    def with_margins(self, records: DataFrame, model: PairModel, vector_set: str = "lower",
                     lowercase: bool = False, id_col: str = "record_id",
                     text_col: str = "text", keys: list[str] | None = None) -> DataFrame:
        """Records with the pair margins of their mean word vector, and ``n_known``.

        With ``keys`` the result holds only the id and those (small) columns and
        needs no join back to the records; without, every column is kept.
        """
        vocab = self.vocab(vector_set, lowercase)
        if keys is None:
            return with_margins(records, vocab, model.weights, id_col, text_col)
        projected = project_vocabulary(vocab, model.weights)
        return small_features(records, projected, list(keys), id_col, text_col, out_col="margins")
