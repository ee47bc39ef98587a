"""Scoring with the one-vs-one pair models: margins, votes, winners, names.

A model is small and bounded (K(K-1)/2 pairs times the vector width), so it is
read to the driver once.  Margins come either from the projected vocabulary
(``features.with_margins``: the mean of the known tokens' margins) or, for rows
that already carry a feature vector, from a compact array expression with the
weights as literals.  Votes and winners are then a pure projection: a record
is scored where it lies, with no join and no shuffle.

Pair (a, b) predicts 1 when its margin w . x is strictly positive and then
votes for a, otherwise for b.  The winners are all classes with the top vote
count, in ascending id order; no votes at all (no model) gives no winner,
which is reported as 'Other'.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "Other"


def class_pairs(n_classes: int) -> list[tuple[int, int]]:
    """All pairs (a, b), a < b, in lexicographic order."""
    return list(combinations(range(n_classes), 2))


@dataclass
class PairModel:
    """Weights of every class pair, held on the driver (model-sized)."""

    pairs: list[tuple[int, int]]
    weights: np.ndarray  # shape (n_pairs, dim)
    version: int | None = None
    n_classes: int = 6
    names: list[str] = field(default_factory=list)

    @classmethod
    def from_frame(cls, model: DataFrame, n_classes: int = 6,
                   names: list[str] | None = None) -> "PairModel":
        rows = sorted(model.select("class_a", "class_b", "weights",
                                   *(["version"] if "version" in model.columns else [])).collect(),
                      key=lambda r: (r["class_a"], r["class_b"]))
        version = rows[0]["version"] if rows and "version" in rows[0] else None
        pairs = [(int(r["class_a"]), int(r["class_b"])) for r in rows]
        weights = np.array([list(r["weights"]) for r in rows], dtype=np.float64)
        return cls(pairs, weights, None if version is None else int(version), n_classes,
                   list(names or []))

    @classmethod
    def zeros(cls, n_classes: int, dim: int, names: list[str] | None = None) -> "PairModel":
        pairs = class_pairs(n_classes)
        return cls(pairs, np.zeros((len(pairs), dim)), None, n_classes, list(names or []))

    @property
    def dim(self) -> int:
        return int(self.weights.shape[1]) if self.weights.ndim == 2 else 0

    def with_weights(self, weights: np.ndarray, version: int | None = None) -> "PairModel":
        return PairModel(self.pairs, np.asarray(weights, dtype=np.float64), version,
                         self.n_classes, self.names)

    def to_rows(self) -> list[tuple[int, int, list[float]]]:
        return [(a, b, [float(x) for x in w]) for (a, b), w in zip(self.pairs, self.weights)]

    def to_frame(self, spark) -> DataFrame:
        """The model as a (class_a, class_b, weights) DataFrame built from literals.

        It is model-sized; building it in the JVM keeps Python workers out of
        the jobs that write it.
        """
        rows = ", ".join(
            f"named_struct('class_a', {a}, 'class_b', {b}, 'weights', "
            f"array({', '.join(_double_sql(x) for x in w)}))"
            for (a, b), w in zip(self.pairs, self.weights))
        return spark.range(1).selectExpr(f"inline(array({rows}))")


def models_frame(spark, models: list[PairModel]) -> DataFrame:
    """Several models as one table: version, class_a, class_b, weights."""
    rows = [(m.version, *row) for m in models for row in m.to_rows()]
    columns = list(zip(*rows)) or [()] * 4
    return spark.createDataFrame(pa.table({
        "version": pa.array(columns[0], pa.int64()), "class_a": pa.array(columns[1], pa.int32()),
        "class_b": pa.array(columns[2], pa.int32()), "weights": pa.array(columns[3], pa.list_(pa.float64()))}))


def _double_sql(x: float) -> str:
    """A SQL double literal that reads back as exactly ``x``."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def _balanced_sum(terms: list[Column]) -> Column:
    while len(terms) > 1:
        terms = [terms[i] + terms[i + 1] if i + 1 < len(terms) else terms[i]
                 for i in range(0, len(terms), 2)]
    return terms[0] if terms else F.lit(0.0)


def margin(features: Column, weights: np.ndarray) -> Column:
    """w . x for one pair, as a compact array expression with literal weights."""
    w = F.array(*[F.lit(float(v)) for v in weights])
    products = F.zip_with(features, w, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def margins(features: Column, model: PairModel) -> Column:
    """array<double> of every pair's margin for rows that carry a feature vector."""
    return F.array(*[margin(features, w) for w in model.weights])


def votes(margins_col: Column, model: PairModel) -> Column:
    """array<int> of K vote counts: votes[c] counts the pairs voting for c."""
    per_class = []
    for c in range(model.n_classes):
        terms = []
        for p, (a, b) in enumerate(model.pairs):
            if c == a:
                terms.append(F.when(margins_col[p] > 0, 1).otherwise(0))
            elif c == b:
                terms.append(F.when(margins_col[p] > 0, 0).otherwise(1))
        per_class.append(_balanced_sum(terms).cast("int") if terms else F.lit(0))
    return F.array(*per_class)


def winners(votes_col: Column, n_classes: int) -> Column:
    """array<int> of all classes with the top count, ascending; empty if no votes."""
    top = F.array_max(votes_col)
    picked = F.array_compact(F.array(*[F.when(votes_col[c] == top, F.lit(c)) for c in range(n_classes)]))
    return F.when(top > 0, picked).otherwise(F.array().cast("array<int>"))


def winner_names(votes_col: Column, names: list[str]) -> Column:
    """array<string> of the winners' names, ascending by id; ['Other'] if no votes."""
    top = F.array_max(votes_col)
    picked = F.array_compact(F.array(*[F.when(votes_col[c] == top, F.lit(n)) for c, n in enumerate(names)]))
    return F.when(top > 0, picked).otherwise(F.array(F.lit(OTHER)))


def decode_labels(ids: Column, names: list[str]) -> Column:
    """Class id to name (null for a null or unknown id)."""
    return F.get(F.array(*[F.lit(n) for n in names]), ids) if names else F.lit(None).cast("string")


def score(df: DataFrame, model: PairModel, margins_col: str = "margins") -> DataFrame:
    """Add votes and winners (ids) to rows that carry the pair margins."""
    return (df.withColumn("votes", votes(F.col(margins_col), model))
            .withColumn("winners", winners(F.col("votes"), model.n_classes)))


def classify(df: DataFrame, model: PairModel, margins_col: str = "margins") -> DataFrame:
    """Add votes, winners and ``predicted``: the winners' names, or ['Other'] without votes."""
    scored = score(df, model, margins_col)
    return scored.withColumn("predicted", winner_names(F.col("votes"), model.names))


def evaluate(df: DataFrame, model: PairModel, label_col: str = "label_id",
             margins_col: str = "margins") -> DataFrame:
    """Classify rows with a valid label and flag ``correct`` (true class among winners)."""
    out = classify(df, model, margins_col)
    return (out.withColumn("correct", F.array_contains("winners", F.col(label_col)).cast("int"))
            .withColumn("actual", decode_labels(F.col(label_col), model.names)))
