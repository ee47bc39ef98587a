"""Toxicity by the votes of the nearest labelled examples.

Terms are the words whose presence goes with the label among the examples.
Examples and documents are TF-IDF vectors over these terms, with document
frequencies from the whole collection.  An inverted index finds each document's
nearest examples by exact cosine: examples lie in blocks, each term knows its
largest weight per block, and blocks that cannot beat the neighbours found so
far are skipped.  Neighbours vote with their similarity; votes become
probabilities by how votes among the examples themselves turned out.
"""

from __future__ import annotations

import re
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicvote.llm.labelled import sample
from topicvote.llm.tables import keep

#: Labelled examples in the index, terms, and neighbours that vote.
EXAMPLES, TERMS, NEIGHBOURS = 20_000, 2_000, 25
#: A term needs this many examples and this log-likelihood ratio (chi-squared, one degree of freedom).
TERM_EXAMPLES, TERM_RATIO = 5, 30.0
#: Words that mostly occur with the label need less, as those of small languages are in few examples.
MARKER_RATIO = 15.0
BLOCK = 512
#: Documents that a task scores.
TASK_ROWS = 10_000
VECTOR = "array<struct<term:int,n:int>>"
SCORE = "struct<score:double,evidence:array<struct<doc_id:long,similarity:double,label:int>>>"

_WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> list[str]:
    """The runs of letters of a whole text, in lower case."""
    return _WORD.findall(text.lower()) if text else []


def select_terms(examples: DataFrame) -> list[str]:
    """The words most strongly tied to ``label`` (0 or 1), by log-likelihood ratio of their presence."""
    @F.arrow_udf("array<string>")
    def distinct(texts):
        import pyarrow as pa

        return pa.array([sorted(set(words(t))) for t in texts.to_pylist()], pa.list_(pa.string()))

    totals = examples.agg(F.count("*").alias("rows"), F.coalesce(F.sum("label"), F.lit(0)).alias("ones")).first()
    if not 0 < totals["ones"] < totals["rows"]:
        return []
    found = (examples.select("label", F.explode(distinct("text")).alias("word")).groupBy("word")
             .agg(F.count("*").alias("n"), F.sum("label").alias("k")).where(F.col("n") >= TERM_EXAMPLES))

    def part(observed, expected):
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)

    n, k, rows, ones = F.col("n"), F.col("k"), F.lit(totals["rows"]), F.lit(totals["ones"])
    rate = ones / rows
    ratio = 2 * (part(k, n * rate) + part(n - k, n * (1 - rate))
                 + part(ones - k, (rows - n) * rate) + part(rows - n - ones + k, (rows - n) * (1 - rate)))
    enough = F.when(2 * k >= n, MARKER_RATIO).otherwise(TERM_RATIO)
    return [r["word"] for r in found.withColumn("ratio", ratio).where(F.col("ratio") >= enough)
            .orderBy(F.desc("ratio"), "word").limit(TERMS).collect()]


class ExampleIndex:
    """Labelled TF-IDF vectors behind a block-max inverted index."""

    def __init__(self, ids, labels, vectors: list[dict[int, int]], idf, base_rate: float):
        import numpy as np

        self.idf, self.base_rate = idf, base_rate
        # Like vectors next to each other keep the blocks' maxima tight.
        order = sorted(range(len(ids)), key=lambda i: (sorted(vectors[i]), ids[i]))
        self.ids, self.labels = np.array(ids, "i8")[order], np.array(labels, "i4")[order]
        self.n_blocks = -(-len(ids) // BLOCK)
        postings: dict[int, list[tuple[int, float]]] = {}
        for row, i in enumerate(order):
            for term, weight in self._weigh(tuple(sorted(vectors[i].items()))):
                postings.setdefault(term, []).append((row, weight))
        self._postings, self._maxima = {}, {}
        for term, found in postings.items():
            rows = np.array([r for r, _ in found])
            weights = np.array([w for _, w in found])
            maxima = np.zeros(self.n_blocks)
            np.maximum.at(maxima, rows // BLOCK, weights)
            starts = np.searchsorted(rows, np.arange(self.n_blocks + 1) * BLOCK)
            self._postings[term], self._maxima[term] = (rows, weights, starts), maxima
        self.search = lru_cache(maxsize=50_000)(self._search)
        votes = [self._vote(tuple(sorted(vectors[i].items())), int(ids[i]))[0] for i in order]
        self._curve = _isotonic(votes, self.labels.tolist())

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "search"}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.search = lru_cache(maxsize=50_000)(self._search)

    def _weigh(self, vector):
        import math

        raw = [(t, (1 + math.log(n)) * self.idf[t]) for t, n in vector]
        norm = math.sqrt(sum(w * w for _, w in raw)) or 1.0
        return [(t, w / norm) for t, w in raw]

    def _search(self, vector, count):
        """The ``count`` most similar examples as (similarity, row), exactly; ties by row."""
        import numpy as np

        query = [(t, w) for t, w in self._weigh(vector) if t in self._postings]
        bounds = np.zeros(self.n_blocks)
        for term, weight in query:
            bounds += weight * self._maxima[term]
        best: list[tuple[float, int]] = []
        bounds = np.round(bounds, 12)
        for block in np.argsort(-bounds, kind="stable").tolist():
            # A block that can only equal the last neighbour must hold earlier rows.
            if bounds[block] <= 0 or len(best) == count and (-bounds[block], block * BLOCK) > best[-1]:
                break
            found = np.zeros(BLOCK)
            for term, weight in query:
                rows, weights, starts = self._postings[term]
                at = slice(starts[block], starts[block + 1])
                found[rows[at] - block * BLOCK] += weight * weights[at]
            found = np.round(found, 12)
            near = np.flatnonzero(found >= (-best[-1][0] if len(best) == count else 1e-12))
            near = near[np.argsort(-found[near], kind="stable")[:count]]
            best = sorted(best + list(zip((-found[near]).tolist(), (block * BLOCK + near).tolist())))[:count]
        return [(-s, r) for s, r in best]

    def _vote(self, vector, without: int | None = None):
        """The similarity-weighted share of label 1 among the neighbours, and the neighbours."""
        near = [(s, r) for s, r in self.search(vector, NEIGHBOURS + 1) if self.ids[r] != without][:NEIGHBOURS]
        total = sum(s for s, _ in near)
        return (sum(s * int(self.labels[r]) for s, r in near) / total if total else self.base_rate), near

    def score(self, vector) -> tuple[float, list[dict]]:
        """A calibrated probability of label 1 and the three nearest examples."""
        import numpy as np

        if not vector:
            return self.base_rate, []
        vote, near = self._vote(vector)
        evidence = [{"doc_id": int(self.ids[r]), "similarity": s, "label": int(self.labels[r])} for s, r in near[:3]]
        return float(np.interp(vote, *self._curve)) if near else self.base_rate, evidence


def _isotonic(votes: list[float], labels: list[int]) -> tuple[list[float], list[float]]:
    """Points of the rising curve from votes to observed rates (pool adjacent violators)."""
    pools: list[list[float]] = []        # sum of votes, sum of labels, rows
    for vote, label in sorted(zip(votes, labels)):
        pools.append([vote, label, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    if not pools:
        return [0.0], [0.0]
    return [v / n for v, _, n in pools], [k / n for _, k, n in pools]


def score(docs: DataFrame, labels: DataFrame, label: str, examples: int = EXAMPLES) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence`` (the nearest examples) of every document.

    Reads ``doc_id`` and ``text`` of ``docs`` only.  A document without any of the
    terms, such as an empty one or a null text, gets the rate of label 1 among
    the examples without any.  If no word goes with the label, every document
    does.  Repeated rows are scored each; of an example's repeated rows one
    counts.  A document that is itself an example finds itself among its
    neighbours, as its text alone decides its score.  An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    chosen = keep(sample(docs, labels, label, examples), "toxicity-examples")
    terms = {w: i for i, w in enumerate(select_terms(chosen))}

    @F.arrow_udf(VECTOR)
    def vector(texts):
        import pyarrow as pa

        rows = []
        for text in texts.to_pylist():
            counts: dict[int, int] = {}
            for term in filter(None, map(numbered, words(text))):
                counts[term - 1] = counts.get(term - 1, 0) + 1
            rows.append([{"term": t, "n": n} for t, n in sorted(counts.items())])
        return pa.array(rows, pa.list_(pa.struct([("term", pa.int32()), ("n", pa.int32())])))

    numbered = {w: i + 1 for w, i in terms.items()}.get
    vectors = keep(docs.select("doc_id", vector("text").alias("vector")), "toxicity-vectors")
    n_docs = vectors.count()
    found = _index(vectors, chosen.select("doc_id", "label").distinct(), n_docs, len(terms))
    index = docs.sparkSession.sparkContext.broadcast(found)

    @F.arrow_udf(SCORE)
    def scored(rows):
        import pyarrow as pa

        found = [index.value.score(tuple((e["term"], e["n"]) for e in row)) for row in rows.to_pylist()]
        evidence = pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("label", pa.int32())])
        return pa.array([{"score": s, "evidence": e} for s, e in found],
                        pa.struct([("score", pa.float64()), ("evidence", pa.list_(evidence))]))

    # The vectors are small, so a few files hold many documents.
    spread = vectors.repartition(max(docs.sparkSession.sparkContext.defaultParallelism, -(-n_docs // TASK_ROWS)))
    return spread.select("doc_id", scored("vector").alias("found")).select("doc_id", "found.*")


def _document_frequencies(vectors: DataFrame, n_terms: int):
    """In how many documents each term occurs, added up within each task first."""
    import numpy as np

    def counted(batches):
        import pyarrow as pa

        total = np.zeros(n_terms, "i8")
        for batch in batches:
            terms = batch.column("vector").flatten().field("term").to_numpy(zero_copy_only=False)
            total += np.bincount(terms, minlength=n_terms)
        yield pa.RecordBatch.from_pydict({"term": np.arange(n_terms, dtype="i4"), "n": total})

    sums = vectors.select("vector").mapInArrow(counted, "term int, n long").groupBy("term").agg(F.sum("n"))
    return dict(sums.collect())


def _index(vectors: DataFrame, chosen: DataFrame, n_docs: int, n_terms: int) -> ExampleIndex:
    """The index over the bounded example rows, with document frequencies over all rows."""
    import math

    frequency = _document_frequencies(vectors, n_terms)
    idf = [math.log((1 + n_docs) / (1 + frequency.get(t, 0))) + 1 for t in range(n_terms)]
    rows = vectors.join(F.broadcast(chosen), "doc_id")
    without = rows.where(F.size("vector") == 0).agg(F.avg("label")).first()[0]
    with_terms = rows.where(F.size("vector") > 0).dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    return ExampleIndex([r["doc_id"] for r in with_terms], [r["label"] for r in with_terms],
                        [{e["term"]: e["n"] for e in r["vector"]} for r in with_terms], idf, float(without or 0.0))
