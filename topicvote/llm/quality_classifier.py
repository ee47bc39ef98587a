"""Text quality by random-indexing word vectors and a small neural network.

Every word has a sparse random index vector, made from its hash.  Its word
vector is the sum of the index vectors that surround it in the labelled sample,
plus its own.  A document is the mean of its words' vectors, with the length of
that mean and the number of words: few different words leave a long mean, and
so do few words.  A network with one hidden
layer turns this into a score, divided by a temperature that makes it a
probability on rows the network has not seen.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicvote.llm.labelled import sample

#: Labelled rows the model learns from, words with a vector of their own, and
#: the vectors' width.  A word counts if it occurs in this many of the rows.
ROWS, WORDS, WIDTH, WORD_ROWS = 12_000, 20_000, 48, 5
HIDDEN, EPOCHS, WINDOW = 32, 60, 2
FEATURES = WIDTH + 2

_TOKEN = re.compile(r"[^\W\d_]+|\d|[^\w\s]+")


def shape(token: str) -> str:
    """What stands for a word without a vector: its kind and case."""
    if token[0].isalpha():
        return " XX" if token.isupper() and len(token) > 1 else " Xx" if token[0].isupper() else " xx"
    return " 0" if token[0].isdigit() else " " + token[0]


def index_vector(token: str):
    """A fixed vector with a tenth of its entries 1 or -1, chosen by the token's hash."""
    import numpy as np

    rng = np.random.default_rng(zlib.crc32(token.encode("utf-8", "replace")))
    vector = np.zeros(WIDTH, "f4")
    at = rng.choice(WIDTH, WIDTH // 10, replace=False)
    vector[at] = rng.choice([-1.0, 1.0], WIDTH // 10)
    return vector


@dataclass
class WordVectors:
    """Rows of word vectors by token; unknown tokens take the row of their shape."""

    rows: dict[str, int]
    matrix: object
    _shapes: dict[str, int] = field(default_factory=dict)

    def numbers(self, text: str | None) -> list[int]:
        """The row of every token of a text; 0 for one without any."""
        get = self.rows.get
        tokens = _TOKEN.findall(text) if text else []
        found = list(map(get, tokens))
        if None in found:
            found = [get(shape(t), 0) if n is None else n for t, n in zip(tokens, found)]
        return found

    def pooled(self, texts: Iterable[str | None]):
        """One row of features per text; zeros for a text without tokens."""
        import numpy as np

        out = []
        for text in texts:
            numbers = self.numbers(text)
            counts = np.bincount(numbers or [0])
            used = np.flatnonzero(counts)
            mean = (counts[used] @ self.matrix[used]) / counts.sum()
            out.append(np.append(mean, [np.log(np.linalg.norm(mean) + 1e-3), np.log1p(len(numbers))]))
        return np.array(out, "f4").reshape(-1, FEATURES)


def learn_vectors(examples: DataFrame) -> WordVectors:
    """Word vectors from the contexts in ``examples``' texts (a bounded sample)."""
    import numpy as np

    @F.arrow_udf("array<string>")
    def distinct(texts):
        import pyarrow as pa

        return pa.array([sorted({x for w in _TOKEN.findall(t or "") for x in (w, shape(w))})
                         for t in texts.to_pylist()], pa.list_(pa.string()))

    common = (examples.select(F.explode(distinct("text")).alias("token")).groupBy("token").count()
              .where(F.col("count") >= WORD_ROWS).orderBy(F.desc("count"), "token").limit(WORDS))
    tokens = [r["token"] for r in common.collect()]
    rows = {t: i + 1 for i, t in enumerate(tokens)}
    index = np.vstack([np.zeros((1, WIDTH), "f4"), *(index_vector(t)[None] for t in tokens)])
    plain = WordVectors(rows, index)

    def contexts(batches):
        import pyarrow as pa

        total = np.zeros_like(index)
        for batch in batches:
            for text in batch["text"].to_pylist():
                at = np.array(plain.numbers(text), "i8")
                for step in range(1, WINDOW + 1):
                    np.add.at(total, at[step:], index[at[:-step]])
                    np.add.at(total, at[:-step], index[at[step:]])
        yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], pa.binary())})

    # A few tasks share the bounded sample; each returns one matrix.
    parts = examples.select("text").repartition(4).mapInArrow(contexts, "total binary").collect()
    total = sum((np.frombuffer(r["total"], "f4").reshape(index.shape) for r in parts), np.zeros_like(index))
    norm = np.linalg.norm(total, axis=1, keepdims=True)
    around = total / np.where(norm > 0, norm, 1)
    around -= around[1:].mean(axis=0) if len(tokens) else 0
    around[0] = 0
    return WordVectors(rows, (index / np.sqrt(WIDTH // 10) + around).astype("f4"))


@dataclass
class QualityModel:
    """Word vectors, the network's weights, and the temperature."""

    vectors: WordVectors
    center: object
    scale: object
    weights: list
    temperature: float = 1.0

    def _logits(self, features):
        import numpy as np

        w1, b1, w2, b2 = self.weights
        return np.maximum((features - self.center) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, features):
        import numpy as np

        return 1 / (1 + np.exp(-np.clip(self._logits(features) / self.temperature, -30, 30)))


def fit_network(vectors: WordVectors, features, labels, seed: int = 7) -> QualityModel:
    """Train on four fifths of the rows; the last fifth sets the temperature."""
    import numpy as np

    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    features, labels = features[order], labels[order].astype("f8")
    cut = max(1, len(labels) * 4 // 5)
    x, y = features[:cut], labels[:cut]
    model = QualityModel(vectors, x.mean(0), x.std(0) + 1e-3, [
        rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
        rng.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN), np.zeros(1)])
    x = (x - model.center) / model.scale
    first, second, step = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights], 0
    for _ in range(EPOCHS):
        for at in np.array_split(rng.permutation(cut), max(1, cut // 256)):
            w1, b1, w2, _ = model.weights
            hidden = np.maximum(x[at] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + model.weights[3], -30, 30))) - y[at]) / len(at)
            back = np.outer(error, w2) * (hidden > 0)
            slopes = [x[at].T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
            step += 1
            for w, g, m, v in zip(model.weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    rest, truth = features[cut:], labels[cut:]
    if len(truth):
        def loss(temperature):
            model.temperature = temperature
            p = np.clip(model.probabilities(rest), 1e-9, 1 - 1e-9)
            return -(truth * np.log(p) + (1 - truth) * np.log(1 - p)).mean()
        model.temperature = min(np.geomspace(0.25, 8, 41).tolist(), key=loss)
    return model


def fit(docs: DataFrame, labels: DataFrame, label: str, rows: int = ROWS) -> QualityModel:
    """Learn ``label`` (0 or 1) from at most ``rows`` labelled texts outside the held-out share.

    Without any labelled row every text scores one half.
    """
    import numpy as np

    examples = sample(docs.select("doc_id", "text"), labels, label, rows)
    vectors = learn_vectors(examples)

    @F.arrow_udf("binary")
    def features(texts):
        import pyarrow as pa

        return pa.array([row.tobytes() for row in vectors.pooled(texts.to_pylist())], pa.binary())

    found = examples.select("doc_id", "label", features("text").alias("features")).collect()
    found.sort(key=lambda r: r["doc_id"])
    if not found:
        zeros = np.zeros
        return QualityModel(vectors, zeros(FEATURES), zeros(FEATURES) + 1,
                            [zeros((FEATURES, HIDDEN)), zeros(HIDDEN), zeros(HIDDEN), zeros(1)])
    return fit_network(vectors, np.array([np.frombuffer(r["features"], "f4") for r in found]),
                       np.array([r["label"] for r in found]))


def score(spark, model: QualityModel):
    """A function from a text column to its score, 0 to 1; empty and null texts score alike."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts):
        import pyarrow as pa

        model = shared.value
        return pa.array(model.probabilities(model.vectors.pooled(texts.to_pylist())).astype("f8"), pa.float64())

    return scored
